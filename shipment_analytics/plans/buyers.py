"""Jobs on buyers' ordering profiles and on who supplies flagged buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import buyers
from ..sources.tables import shipments


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers clustered by volumes, drug mix and order sizes."""
    return buyers.buyer_segments(buyers.buyer_profiles(shipments(spark, data_dir)))


def buyer_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's business activity as predicted from its ordering pattern."""
    return buyers.classify_activity(buyers.buyer_profiles(shipments(spark, data_dir)))


def supply_to_flagged_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distributor families' yearly supply to buyers whose monthly volumes stand out."""
    return buyers.supply_to_flagged_buyers(shipments(spark, data_dir))
