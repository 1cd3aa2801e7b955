"""Mend the warehouse so that its marts count right."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quality import dedup_shipments, spelling_form
from .sizing import broadcast_if_small


def clean_shipments(rows: DataFrame) -> DataFrame:
    """Join the spellings of each city, fill in missing drug names and drop double loads.

    A city gets the spelling found on most rows, ties to the smallest. A
    missing drug name comes from the product code, if all its other rows name
    one drug. Both tables of corrections hold only what changes and are
    broadcast while they are small: a join by city or product code would put
    all rows of a common one into one task.
    """
    cities = rows.filter("buyerCity is not null").groupBy("buyerCity").agg(F.count("*").alias("n")).withColumn("form", spelling_form(F.col("buyerCity")))
    usual = cities.groupBy("form").agg(F.min(F.struct((-F.col("n")).alias("less"), "buyerCity"))["buyerCity"].alias("usual_city"))
    respelled = cities.join(usual, "form").filter("buyerCity <> usual_city").select("buyerCity", "usual_city")
    named = rows.filter("NDC is not null").groupBy("NDC").agg(F.min("drugName").alias("only_drug"), F.max("drugName").alias("last"), F.count_if(F.col("drugName").isNull()).alias("unnamed"))
    named = named.filter("only_drug = last and unnamed > 0").select("NDC", "only_drug")
    respelled, _ = broadcast_if_small(respelled)
    named, _ = broadcast_if_small(named)
    mended = rows.join(respelled, "buyerCity", "left").join(named, "NDC", "left")
    mended = mended.withColumns({"buyerCity": F.coalesce("usual_city", "buyerCity"), "drugName": F.coalesce("drugName", "only_drug")})
    return dedup_shipments(mended.select(*rows.columns))
