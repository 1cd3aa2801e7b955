"""Session helpers: a tuned local session and the shared work folder.

Jobs that must materialise intermediate tables (to cut lineage, or because
their result is what they wrote, read back) write under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared storage on
a real cluster, so a lost executor never takes written state with it. Only
a local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shipment-analytics") -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the SparkContext as well.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session is local (tests, laptops) a new temporary folder is used; on a
    cluster an unset value is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that materialise state")
        configured = tempfile.mkdtemp(prefix="shipment-analytics-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of a job, under the checkpoint
    root. Nothing is created; the job's first write creates it."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/shipment-analytics/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Set session options for the duration of one action, then restore them."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
