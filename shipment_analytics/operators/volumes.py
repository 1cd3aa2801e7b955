"""Volume analytics: dosage units, weights and relationships over time.

Analysts measure volume in dosage units (pills) rather than transactions.
Every job here aggregates first, with partial aggregation before the
shuffle, and runs windows only over the aggregated rows, whose partitions
are bounded by the number of months, years or buyers in a group rather
than by the number of shipments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_index, month_label, strict_date, utc_date
from ..functions.text import contains_phrase, keyword_view
from .histograms import top_terms


def units() -> Column:
    """Summed dosage units, NULLs ignored, 0 when none is known."""
    return F.coalesce(F.sum("dosageUnit"), F.lit(0.0)).alias("units")


def with_valid_date(rows: DataFrame, name: str = "_date") -> DataFrame:
    """Rows with a valid ``MMddyyyy`` date only, the date parsed into ``name``."""
    return rows.withColumn(name, strict_date(F.col("transactionDate"))).where(F.col(name).isNotNull())


def pills_per_buyer_year(rows: DataFrame) -> DataFrame:
    return rows.groupBy("buyerDEA", "drugName", "transactionYear").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("dosageUnit").alias("dosage_units"),
        F.sum("calcBaseWTInGm").alias("base_grams"),
    )


def reporter_market_share(rows: DataFrame) -> DataFrame:
    per_family = rows.groupBy("reporterFamily", "drugName", "transactionYear").agg(units())
    market = Window.partitionBy("drugName", "transactionYear")
    total = F.sum("units").over(market)
    return per_family.withColumn("share", F.when(total != 0, F.col("units") / total))


def top_buyers_per_state(rows: DataFrame, size: int = 10) -> DataFrame:
    per_buyer = (
        rows.where(F.col("buyerDEA").isNotNull())
        .groupBy("buyerState", "transactionYear", "buyerDEA")
        .agg(units())
    )
    ranked = top_terms(per_buyer, "buyerDEA", "units", size, by=("buyerState", "transactionYear"))
    return ranked.select("buyerState", "transactionYear", F.col("rank").cast("int"), "buyerDEA", "units")


def shipments_rollup(rows: DataFrame) -> DataFrame:
    """Totals with subtotals for drug > buyer state > year and a grand total."""
    keys = ["drugName", "buyerState", "transactionYear"]
    grouped = rows.rollup(*keys).agg(
        F.count(F.lit(1)).alias("transactions"), units(), F.grouping_id(*keys).alias("_gid")
    )
    level = F.lit(3) - (F.col("_gid").bitwiseAND(1) + F.shiftright("_gid", 1).bitwiseAND(1) + F.shiftright("_gid", 2).bitwiseAND(1))
    return grouped.select(level.cast("int").alias("level"), *keys, "transactions", "units")


def distinct_buyers_per_drug_month(rows: DataFrame) -> DataFrame:
    dated = with_valid_date(rows).withColumn("month", month_label(F.col("_date")))
    return dated.groupBy("drugName", "month").agg(
        F.countDistinct("buyerDEA").alias("buyers"), F.count(F.lit(1)).alias("shipments")
    )


def buyer_month_trailing_avg(rows: DataFrame, months: int = 6) -> DataFrame:
    """Monthly units beside the mean of the ``months`` calendar months before.

    Missing months count as 0, so the mean is the window's sum divided by
    ``months``; the window is a range over a month number, so gaps are
    handled without generating empty months.
    """
    dated = with_valid_date(rows).where(F.col("buyerDEA").isNotNull() & F.col("drugName").isNotNull())
    monthly = dated.groupBy("buyerDEA", "drugName", month_index(F.col("_date")).alias("_m")).agg(
        F.min("_date").alias("_first"), units()
    )
    before = Window.partitionBy("buyerDEA", "drugName").orderBy("_m").rangeBetween(-months, -1)
    return monthly.select(
        "buyerDEA",
        "drugName",
        month_label(F.col("_first")).alias("month"),
        "units",
        (F.coalesce(F.sum("units").over(before), F.lit(0.0)) / months).alias("trailing_avg"),
    )


def year_over_year_growth(rows: DataFrame) -> DataFrame:
    dated = with_valid_date(rows)
    yearly = dated.groupBy("buyerState", "drugName", F.year("_date").alias("year")).agg(units())
    previous = Window.partitionBy("buyerState", "drugName").orderBy("year").rangeBetween(-1, -1)
    prev = F.sum("units").over(previous)
    return yearly.select(
        "buyerState",
        "drugName",
        F.col("year").cast("int"),
        "units",
        prev.alias("prev_units"),
        F.when(prev != 0, F.col("units") / prev - 1).alias("growth"),
    )


def running_units_per_drug(rows: DataFrame) -> DataFrame:
    dated = with_valid_date(rows).withColumn("month", month_label(F.col("_date")))
    monthly = dated.groupBy("drugName", "month").agg(units())
    so_far = Window.partitionBy("drugName").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_units", F.sum("units").over(so_far))


def buyer_first_last_shipment(rows: DataFrame) -> DataFrame:
    dated = rows.where(F.col("buyerDEA").isNotNull()).withColumn("_date", strict_date(F.col("transactionDate")))
    return dated.groupBy("buyerDEA").agg(
        F.min("_date").alias("first_date"),
        F.max("_date").alias("last_date"),
        F.countDistinct("noReporterDEA").alias("reporters"),
        F.count(F.lit(1)).alias("shipments"),
    )


def mme_by_state_year(rows: DataFrame) -> DataFrame:
    return rows.groupBy("buyerState", "drugName", "transactionYear").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum(F.col("calcBaseWTInGm") * F.col("MMEConversionFactor")), F.lit(0.0)).alias("mme_grams"),
    )


def top_cities_per_month(rows: DataFrame, size: int = 20) -> DataFrame:
    dated = with_valid_date(rows).where(F.col("drugName").isNotNull() & F.col("buyerCity").isNotNull())
    counts = dated.groupBy("drugName", month_label(F.col("_date")).alias("month"), "buyerCity").agg(
        F.count(F.lit(1)).alias("shipments")
    )
    ranked = top_terms(counts, "buyerCity", "shipments", size, by=("drugName", "month"))
    return ranked.select("drugName", "month", F.col("rank").cast("int"), "buyerCity", "shipments")


def ingestion_lag_report(rows: DataFrame, days: int = 365) -> DataFrame:
    dated = rows.select(
        utc_date(F.col("ingestedAt")).alias("ingest_date"), strict_date(F.col("transactionDate")).alias("_date")
    )
    return dated.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_date").alias("dated"),
        F.min("_date").alias("oldest"),
        F.max("_date").alias("newest"),
        F.sum(F.when(F.datediff("ingest_date", "_date") > days, 1).otherwise(0)).cast("bigint").alias("over_365"),
    )


def reporter_buyer_monthly(rows: DataFrame) -> DataFrame:
    dated = with_valid_date(rows)
    return dated.groupBy("noReporterDEA", "buyerDEA", "drugName", month_label(F.col("_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"), units()
    )


def text_phrase_search(rows: DataFrame, field: str, phrase: str) -> DataFrame:
    """Buyers whose ``field`` holds the phrase as consecutive words, any case."""
    return (
        rows.where(contains_phrase(F.col(field), phrase))
        .groupBy("buyerDEA", field)
        .agg(F.count(F.lit(1)).alias("shipments"))
    )


def exact_field_lookup(rows: DataFrame, field: str, value: str) -> DataFrame:
    """Shipments per distributor whose ``field`` equals ``value`` exactly.

    Like an index's keyword view of a text field, values longer than 256
    characters are not searchable. The plain equality goes first so that it
    reaches the scan as a pushed filter.
    """
    return (
        rows.where((F.col(field) == value) & keyword_view(F.col(field)).isNotNull())
        .groupBy("noReporterDEA")
        .agg(F.count(F.lit(1)).alias("shipments"))
    )


def _join_on_peers(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL (a NULL business activity is a peer group too)."""
    renamed = right.select(*[F.col(c).alias(f"_peer_{c}") for c in keys], *[c for c in right.columns if c not in keys])
    condition = [F.col(c).eqNullSafe(F.col(f"_peer_{c}")) for c in keys]
    return left.join(renamed, condition).drop(*[f"_peer_{c}" for c in keys])


# Scale factor that makes the median absolute deviation estimate the
# standard deviation of normally distributed data.
MAD_TO_SIGMA = 1.4826


def order_anomaly_scores(rows: DataFrame, threshold: float = 3.5, least_spread: float = 0.25, accuracy: int = 10_000) -> DataFrame:
    """How unusual each buyer-month's dosage units are against its peers.

    Peers are the buyers with the same business activity ordering the same
    drug in the same month. Volumes differ by factors rather than amounts, so
    the score is a robust z-score of ``log(1 + units)``: the distance to the
    peer median over 1.4826 times ``peer_mad``, the median absolute
    deviation. The spread counts as ``least_spread`` at least, so peers that
    all order alike still give a score. A buyer-month is flagged when its
    score exceeds ``threshold``. Medians come from quantile sketches (rank
    error at most n / ``accuracy``), so a peer group of any size is
    summarised in fixed memory.
    """
    dated = with_valid_date(rows).where(F.col("buyerDEA").isNotNull() & F.col("drugName").isNotNull())
    monthly = dated.groupBy("buyerDEA", "buyerBusAct", "drugName", month_label(F.col("_date")).alias("month")).agg(units())
    peers = ["buyerBusAct", "drugName", "month"]
    centre = monthly.groupBy(*peers).agg(
        F.percentile_approx("units", 0.5, accuracy).alias("peer_median"), F.count(F.lit(1)).alias("peers")
    )
    distance = F.log1p(F.greatest("units", F.lit(0.0))) - F.log1p(F.greatest("peer_median", F.lit(0.0)))
    with_centre = _join_on_peers(monthly, centre, peers).withColumn("_distance", distance)
    spread = with_centre.groupBy(*peers).agg(F.percentile_approx(F.abs("_distance"), 0.5, accuracy).alias("peer_mad"))
    scored = _join_on_peers(with_centre, spread, peers)
    score = F.col("_distance") / F.greatest(F.col("peer_mad") * MAD_TO_SIGMA, F.lit(least_spread))
    return scored.withColumn("score", score).withColumn("flagged", F.col("score") > threshold).drop("_distance")


def monthly_units_forecast(rows: DataFrame, horizon: int = 3) -> DataFrame:
    """Dosage units forecast for the ``horizon`` months after the data's last month.

    A series is a (drugName, buyerState) pair's monthly units from its first
    month to the last month of the whole table, months without shipments
    counting 0. The forecast extends the series' least-squares linear trend
    and is never below 0. Empty months add nothing to the sums that the trend
    needs, so one aggregation over the shipments is enough.
    """
    # Months are counted from January 2000, which keeps the sums small.
    month = month_index(F.col("_date")) - 2000 * 12
    amount = F.coalesce(F.col("dosageUnit"), F.lit(0.0))
    series = with_valid_date(rows).groupBy("drugName", "buyerState").agg(
        F.min(month).alias("_first"), F.max(month).alias("_end"), F.sum(amount).alias("sy"), F.sum(month * amount).alias("_sty")
    )
    n, sy = F.col("n"), F.col("sy")
    mean_x = (n - 1) / 2
    covariance = F.col("_sty") - F.col("_first") * sy - mean_x * sy
    fitted = (
        series.withColumn("_last", series.agg(F.max("_end")).scalar())
        .withColumn("n", (F.col("_last") - F.col("_first") + 1).cast("double"))
        .withColumn("trend_per_month", F.when(n > 1, covariance * 12 / (n * (n * n - 1))).otherwise(0.0))
    )
    ahead = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_step"))
    target = F.col("_last") + F.col("_step") + 2000 * 12
    return ahead.select(
        "drugName",
        "buyerState",
        F.format_string("%04d-%02d", F.floor(target / 12).cast("int"), (target % 12 + 1).cast("int")).alias("month"),
        F.greatest(sy / n + F.col("trend_per_month") * (n - 1 + F.col("_step") - mean_x), F.lit(0.0)).alias("forecast_units"),
        "trend_per_month",
        n.cast("bigint").alias("history_months"),
    )
