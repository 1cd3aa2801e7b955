"""Row predicates of the saved searches.

A search is a conjunction of non-scoring clauses: match-all, exact keyword
equality and an inclusive time range. Keyword fields compare whole values,
case-sensitively, so ``BROOKLYN`` does not match ``Brooklyn``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.dates import date_bounds, strict_date


def match_all() -> Column:
    return F.lit(True)


def keyword(field: str, value: str) -> Column:
    """Whole-value, case-sensitive equality on a keyword field."""
    return F.col(field) == F.lit(value)


def all_of(*clauses: Column) -> Column:
    """AND of clauses, without scoring."""
    return reduce(and_, clauses, match_all())


def time_range(
    date_text: str,
    gte: str | dt.datetime,
    lte: str | dt.datetime,
    year_partition: str | None = None,
) -> Column:
    """Rows whose date (midnight UTC) lies in [gte, lte], both inclusive.

    Besides the exact test on the parsed date, the clause adds a cheap test
    that reaches the scan: a valid ``MMddyyyy`` date of year Y ends with
    "Y", so ``endswith`` on the range's years never removes a matching row
    and is pushed into the Parquet reader. On a warehouse whose year
    partition this library derived from the date, ``year_partition`` names
    that column and the years prune whole partitions.
    """
    first, last = date_bounds(gte, lte)
    if first > last:
        return F.lit(False)
    years = [str(y) for y in range(first.year, last.year + 1)]
    date = strict_date(F.col(date_text))
    exact = date.between(F.lit(first), F.lit(last))
    if year_partition is not None:
        return F.col(year_partition).isin(years) & exact
    return reduce(or_, [F.col(date_text).endswith(y) for y in years]) & exact
