"""What kind of buyer orders how: ordering profiles, segments, activity and flagged supply.

Shipments are summed up per buyer first, so the models see one short row for
each buyer. ``pyspark.ml`` trains on those rows where they lie.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_index, month_label
from ..session import work_folder
from .volumes import order_anomaly_scores, units, with_valid_date

DRUGS = ("OXYCODONE", "HYDROCODONE")
#: Volumes and order sizes differ by factors, so the models see their logarithms.
_LOGGED = ("shipments", "units", "units_per_shipment", "largest_shipment", "active_months", "distributors")


def buyer_profiles(rows: DataFrame, drugs=DRUGS) -> DataFrame:
    """One row per buyer: volumes, order sizes, activity in time and the share of each drug's shipments.

    Rows without buyer or valid date are left out. Unknown and negative
    dosage units count 0. ``business_activity`` is the buyer's most common
    recorded one (the alphabetically first of equals), NULL if none is.
    """
    dated = with_valid_date(rows).where(F.col("buyerDEA").isNotNull())
    amount = F.greatest(F.coalesce("dosageUnit", F.lit(0.0)), F.lit(0.0))
    part = dated.groupBy("buyerDEA", "buyerBusAct", "noReporterDEA", month_index(F.col("_date")).alias("_month")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(amount).alias("_units"), F.max(amount).alias("_largest"),
        *[F.count_if(F.col("drugName") == drug).alias(f"_{drug}") for drug in drugs],
    )
    # Months and distributors of one buyer are few, so their sets stay small.
    by_activity = part.groupBy("buyerDEA", "buyerBusAct").agg(
        F.sum("_rows").alias("_rows"), F.sum("_units").alias("_units"), F.max("_largest").alias("_largest"),
        F.collect_set("_month").alias("_months"), F.collect_set("noReporterDEA").alias("_distributors"),
        *[F.sum(f"_{drug}").alias(f"_{drug}") for drug in drugs],
    )
    known = F.when(F.col("buyerBusAct").isNotNull(), F.struct(-F.col("_rows"), "buyerBusAct"))
    distinct = lambda sets: F.size(F.array_distinct(F.flatten(F.collect_list(sets)))).cast("bigint")
    return by_activity.groupBy("buyerDEA").agg(
        F.min(known)["buyerBusAct"].alias("business_activity"),
        F.sum("_rows").alias("shipments"),
        F.sum("_units").alias("units"),
        (F.sum("_units") / F.sum("_rows")).alias("units_per_shipment"),
        F.max("_largest").alias("largest_shipment"),
        distinct("_months").alias("active_months"),
        distinct("_distributors").alias("distributors"),
        *[(F.sum(f"_{drug}") / F.sum("_rows")).alias(f"{drug.lower()}_share") for drug in drugs],
    )


def _with_features(profiles: DataFrame) -> tuple[DataFrame, list]:
    """Profiles stored once for the passes of training, and the stages that scale them."""
    path = work_folder(profiles.sparkSession, "buyer-profiles")
    shares = [c for c in profiles.columns if c.endswith("_share")]
    logged = [F.log1p(c).alias(f"_log_{c}") for c in _LOGGED]
    profiles.select("*", *logged).write.parquet(path)
    inputs = [f"_log_{c}" for c in _LOGGED] + shares
    stages = [VectorAssembler(inputCols=inputs, outputCol="_raw"), StandardScaler(inputCol="_raw", outputCol="_features", withMean=True)]
    return profiles.sparkSession.read.parquet(path), stages


def buyer_segments(profiles: DataFrame, sizes=(3, 4, 5, 6), seed: int = 7) -> DataFrame:
    """Profiles with the ``segment`` of each buyer, from 1 (smallest mean volume) up.

    K-means runs for every number of segments in ``sizes``, and the one with
    the best silhouette (also returned) is kept. Fewer different buyers than
    the least of ``sizes`` make one segment, without silhouette.
    """
    rows, stages = _with_features(profiles)
    columns = profiles.columns
    if rows.select(*[c for c in rows.columns if c.startswith("_log_") or c.endswith("_share")]).distinct().limit(min(sizes)).count() < min(sizes):
        return rows.select(*columns, F.lit(1).alias("segment"), F.lit(None).cast("double").alias("silhouette"))
    scaled = Pipeline(stages=stages).fit(rows).transform(rows)
    judge = ClusteringEvaluator(featuresCol="_features", predictionCol="_cluster")
    tried = []
    for size in sizes:
        found = KMeans(k=size, seed=seed, featuresCol="_features", predictionCol="_cluster").fit(scaled).transform(scaled)
        tried.append((judge.evaluate(found), -size, found))
    silhouette, _, found = max(tried, key=lambda t: t[:2])
    order = found.groupBy("_cluster").agg(F.avg("_log_units").alias("_mean"))
    # One row per segment, so this window is tiny.
    order = order.select("_cluster", F.row_number().over(Window.orderBy("_mean", "_cluster")).alias("segment"))
    return found.join(F.broadcast(order), "_cluster").select(*columns, "segment", F.lit(silhouette).alias("silhouette"))


def classify_activity(profiles: DataFrame, held_out_of: int = 5) -> DataFrame:
    """Profiles with the ``predicted_activity`` of each buyer and its ``confidence``.

    Multinomial logistic regression learns from the buyers with a recorded
    activity, but for one in ``held_out_of`` of them, chosen by a hash of the
    registration and marked ``held_out``: ``activity_accuracy`` judges the
    model by these. Without any buyer to learn from, nothing is predicted.
    """
    rows, stages = _with_features(profiles)
    rows = rows.withColumn("held_out", F.col("business_activity").isNotNull() & (F.crc32("buyerDEA") % held_out_of == 0))
    training = rows.where(F.col("business_activity").isNotNull() & ~F.col("held_out"))
    columns = [*profiles.columns, "held_out"]
    if training.isEmpty():
        return rows.select(*columns, F.lit(None).cast("string").alias("predicted_activity"), F.lit(None).cast("double").alias("confidence"))
    labels = StringIndexer(inputCol="business_activity", outputCol="_label").fit(training)
    model = Pipeline(
        stages=[*stages, LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial", regParam=0.001)]
    ).fit(labels.transform(training))
    named = IndexToString(inputCol="prediction", outputCol="predicted_activity", labels=labels.labels).transform(model.transform(rows))
    return named.select(*columns, "predicted_activity", F.array_max(vector_to_array("probability")).alias("confidence"))


def activity_accuracy(classified: DataFrame) -> DataFrame:
    """Held-out buyers per recorded activity, and how many of them were predicted right."""
    right = F.col("business_activity") == F.col("predicted_activity")
    return classified.where("held_out").groupBy("business_activity").agg(F.count(F.lit(1)).alias("buyers"), F.count_if(right).alias("right"))


def supply_to_flagged_buyers(rows: DataFrame) -> DataFrame:
    """Units that each distributor family sent per year, and how much went to flagged buyer-months.

    A buyer's month with a drug is flagged by ``order_anomaly_scores``, for
    all its suppliers alike. Supply is summed per family and buyer-month
    before it meets the flags, and per buyer before buyers are counted.
    """
    keys = ["buyerDEA", "drugName", "month"]
    flagged = order_anomaly_scores(rows).where("flagged").select(*keys).distinct().withColumn("_flagged", F.lit(True))
    dated = with_valid_date(rows).where(F.col("buyerDEA").isNotNull() & F.col("drugName").isNotNull())
    supply = dated.groupBy("reporterFamily", *keys[:2], month_label(F.col("_date")).alias("month")).agg(units())
    hit = F.col("_flagged").isNotNull()
    per_buyer = (
        supply.join(flagged, keys, "left")
        .groupBy("reporterFamily", F.substring("month", 1, 4).cast("int").alias("year"), "buyerDEA")
        .agg(F.sum("units").alias("units"), F.sum(F.when(hit, F.col("units")).otherwise(0.0)).alias("flagged_units"), F.max(hit).alias("_hit"))
    )
    total = per_buyer.groupBy("reporterFamily", "year").agg(
        F.sum("units").alias("units"), F.sum("flagged_units").alias("flagged_units"),
        F.count(F.lit(1)).alias("buyers"), F.count_if("_hit").alias("flagged_buyers"),
    )
    share = F.when(F.col("units") != 0, F.col("flagged_units") / F.col("units"))
    return total.select("reporterFamily", "year", "units", "flagged_units", share.alias("flagged_share"), "buyers", "flagged_buyers")
