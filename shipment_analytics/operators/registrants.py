"""Buyers and distributors as registrations: their details, suppliers and successors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_label
from .volumes import with_valid_date

REGISTRATION = {"reporter": "noReporterDEA", "buyer": "buyerDEA"}
#: Detail of a registration and the end of its column's name, which starts with the role.
DETAILS = {"name": "Name", "activity": "BusAct", "address": "Address1", "city": "City", "state": "State", "zip": "Zip", "county": "County"}


def registrant_directory(rows: DataFrame) -> DataFrame:
    """One agreed set of details for every registration in each role.

    Each detail is the value on most of the registration's rows, ties to the
    smallest. Rows are first counted by their whole set of details, so only
    these few combinations are taken apart into details and counted again.
    """
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(key).alias("registration"), *[F.col(role + end).alias(d) for d, end in DETAILS.items()]) for role, key in REGISTRATION.items()])
    sides = rows.select(F.explode(roles).alias("side")).select("side.*").filter("registration is not null")
    sets = sides.groupBy("role", "registration", *DETAILS).agg(F.count("*").alias("n"))
    none = {"text": F.lit(None).cast("string"), "number": F.lit(None).cast("int")}
    taken_apart = F.array(*[F.struct(F.lit(d).alias("detail"), *[c.alias(k) for k, c in (none | {"number" if d == "zip" else "text": F.col(d)}).items()]) for d in DETAILS])
    values = sets.select("role", "registration", "n", F.explode(taken_apart).alias("v")).select("role", "registration", "n", "v.*")
    counted = values.groupBy("role", "registration", "detail", "text", "number").agg(F.sum("n").alias("n"))
    known = F.coalesce(F.col("text"), F.col("number").cast("string")).isNotNull()

    def agreed(detail: str) -> Column:
        order = F.when((F.col("detail") == detail) & known, F.struct(-F.col("n"), "text", "number"))
        return F.min(order)["number" if detail == "zip" else "text"].alias(detail)

    found = counted.groupBy("role", "registration").agg(
        *[agreed(d) for d in DETAILS],
        F.sum(F.when(F.col("detail") == "name", F.col("n"))).alias("shipments"),
        *[F.count_if((F.col("detail") == d) & known).alias(f"{d}_values") for d in DETAILS],
    )
    disputed = sum((F.col(f"{d}_values") > 1).cast("int") for d in DETAILS)
    return found.select("role", "registration", *DETAILS, "shipments", disputed.alias("disputed"))


def distributor_switches(rows: DataFrame) -> DataFrame:
    """Months in which a buyer's main distributor for a drug is another than in the buyer's month before.

    The main distributor delivered most dosage units, ties to the smallest
    registration. After the monthly sums, all steps work on the same partitions
    by buyer and drug.
    """
    series = ["buyerDEA", "drugName"]
    named = with_valid_date(rows).dropna(subset=[*series, "noReporterDEA"])
    monthly = named.groupBy(*series, "noReporterDEA", month_label(F.col("_date")).alias("month")).agg(F.sum(F.coalesce("dosageUnit", F.lit(0.0))).alias("units"))
    known_since = F.min("month").over(Window.partitionBy(*series, "noReporterDEA"))
    largest = F.min(F.struct((-F.col("units")).alias("less"), "noReporterDEA", "since"))
    main = monthly.repartition(*series).withColumn("since", known_since).groupBy(*series, "month").agg(largest.alias("main"))
    earlier = Window.partitionBy(*series).orderBy("month")
    compared = main.select(
        *series, "month", F.lag("month").over(earlier).alias("previous_month"),
        F.lag("main.noReporterDEA").over(earlier).alias("from_reporter"), F.col("main.noReporterDEA").alias("to_reporter"), (F.col("main.since") == F.col("month")).alias("new_supplier"),
    )
    return compared.filter("from_reporter <> to_reporter")


def _same_words(text: Column) -> Column:
    """The words of a text in lower case, joined by spaces; NULL without words."""
    return F.nullif(F.lower(F.trim(F.regexp_replace(text, r"[^\p{L}\p{Nd}]+", " "))), F.lit(""))


def successor_registrations(rows: DataFrame) -> DataFrame:
    """Pairs of a buyer that fell silent and one that began later with its zip and its name or address."""
    dates = with_valid_date(rows).groupBy("buyerDEA").agg(F.min("_date").alias("first"), F.max("_date").alias("last"))
    buyers = registrant_directory(rows).filter("role = 'buyer' and zip is not null").join(dates, F.col("registration") == F.col("buyerDEA"))
    ways = F.array(*[F.struct(F.lit(way).alias("way"), _same_words(F.col(way)).alias("words")) for way in ("name", "address")])
    known = buyers.select("buyerDEA", "zip", "first", "last", F.explode(ways).alias("by")).select("*", "by.*").filter("words is not null")
    old = known.select("zip", "way", "words", F.col("buyerDEA").alias("old_buyer"), "last")
    new = known.select("zip", "way", "words", F.col("buyerDEA").alias("new_buyer"), "first")
    pairs = old.join(new, ["zip", "way", "words"]).filter("first > last")
    return pairs.groupBy("old_buyer", "new_buyer").agg(
        F.bool_or(F.col("way") == "name").alias("same_name"), F.bool_or(F.col("way") == "address").alias("same_address"), F.max(F.date_diff("first", "last")).alias("gap_days")
    )
