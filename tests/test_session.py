"""Session helpers: shared work folders and temporary settings."""

from shipment_analytics.session import checkpoint_root, session_conf, work_folder


def test_work_folders_are_unique_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = work_folder(spark, "job"), work_folder(spark, "job")
    assert first != second
    assert first.startswith(root.rstrip("/")) and second.startswith(root.rstrip("/"))
    assert "/shipment-analytics/job-" in first


def test_session_conf_restores_previous_values(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key, None)
    with session_conf(spark, {key: "false", "spark.shipment.test.unset": "1"}):
        assert spark.conf.get(key) == "false"
        assert spark.conf.get("spark.shipment.test.unset") == "1"
    assert spark.conf.get(key, None) == before
    assert spark.conf.get("spark.shipment.test.unset", None) is None
