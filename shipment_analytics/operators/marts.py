"""Count marts: transactions per drug and date or city.

Every mart measures ``count(drugName)``: the number of transactions whose
drug is known, so a group without a drug has count 0. Keys group on exact
stored values, NULL being a group value of its own.

``all_marts`` computes several marts from one scan with grouping sets, so a
single shuffle (after map-side partial aggregation) serves them all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_KEYS = ["drugName", "transactionYear", "transactionMonth", "transactionDay", "transactionDate"]
MONTH_BY_DATE_KEYS = ["drugName", "transactionYear", "transactionMonth", "transactionDate"]
MONTH_KEYS = ["drugName", "transactionYear", "transactionMonth"]
CITY_BY_DATE_KEYS = ["drugName", "buyerCity", "transactionDate"]
CITY_KEYS = ["drugName", "buyerCity"]

# Column order shared by every union of marts.
MART_UNION_COLUMNS = [
    "mart",
    "drugName",
    "transactionYear",
    "transactionMonth",
    "transactionDay",
    "transactionDate",
    "buyerCity",
    "count",
]
MART_UNION_SCHEMA = (
    "mart string, drugName string, transactionYear string, transactionMonth string, "
    "transactionDay string, transactionDate string, buyerCity string, count bigint"
)

def transactions() -> Column:
    """Rows whose drug is known: a NULL-drug group counts 0."""
    return F.count("drugName").alias("count")


def count_mart(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(transactions())


def mart_day(rows: DataFrame) -> DataFrame:
    """Transactions per drug and transaction day."""
    return count_mart(rows, DAY_KEYS)


def mart_month(rows: DataFrame) -> DataFrame:
    """Transactions per drug and month (year and month parts only)."""
    return count_mart(rows, MONTH_KEYS)


def mart_month_by_date(rows: DataFrame) -> DataFrame:
    """The month mart keyed by the full date as well, so it has day grain."""
    return count_mart(rows, MONTH_BY_DATE_KEYS)


def mart_city(rows: DataFrame) -> DataFrame:
    """Transactions per drug and buyer city over all time."""
    return count_mart(rows, CITY_KEYS)


def mart_city_by_date(rows: DataFrame) -> DataFrame:
    """Transactions per drug, buyer city and date."""
    return count_mart(rows, CITY_BY_DATE_KEYS)


MART_KEY_COLUMNS = [c for c in MART_UNION_COLUMNS if c not in ("mart", "count")]


def all_marts(rows: DataFrame, marts: dict[str, list[str]], by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Several marts in one aggregation, tagged by a ``mart`` column.

    Grouping sets expand each row once per mart before the partial
    aggregation, so the input is scanned once and shuffled once. Columns a
    mart does not group by are NULL; ``grouping_id`` tells a real NULL key
    from an absent one.
    """
    columns = [c for c in MART_UNION_COLUMNS if c not in ("mart", "count")]
    used = [c for c in columns if any(c in keys for keys in marts.values())]
    sets = [[F.col(c) for c in [*by, *keys]] for keys in marts.values()]
    grouped = rows.groupingSets(sets, *[F.col(c) for c in [*by, *used]]).agg(
        transactions(), F.grouping_id(*[F.col(c) for c in [*by, *used]]).alias("_gid")
    )
    name_of: Column | None = None
    for name, keys in marts.items():
        gid = sum(1 << (len(used) - 1 - i) for i, c in enumerate(used) if c not in keys)
        name_of = (F.when(F.col("_gid") == gid, F.lit(name)) if name_of is None
                   else name_of.when(F.col("_gid") == gid, F.lit(name)))
    out = grouped.withColumn("mart", name_of)
    return out.select(*by, *[F.col(c) if c in out.columns else F.lit(None).cast("string").alias(c) for c in MART_UNION_COLUMNS])


def tag_mart(mart: DataFrame, name: str) -> DataFrame:
    """One mart in the union layout: a ``mart`` column and NULL for missing keys."""
    return mart.select(
        *[
            F.lit(name).alias(c) if c == "mart" else (F.col(c) if c in mart.columns else F.lit(None).cast("string").alias(c))
            for c in MART_UNION_COLUMNS
        ]
    )


def union_marts(marts: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [tag_mart(df, name) for name, df in marts.items()])


WAREHOUSE_MARTS = {"day": DAY_KEYS, "month": MONTH_BY_DATE_KEYS, "city": CITY_BY_DATE_KEYS}
RAW_MARTS = {"day": DAY_KEYS, "month": MONTH_BY_DATE_KEYS, "city": CITY_KEYS}
ANALYST_MARTS = {"day": DAY_KEYS, "month": MONTH_KEYS, "city": CITY_KEYS}
