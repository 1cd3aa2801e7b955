"""Jobs that profile the warehouse's columns and layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import profiling
from ..schema import RECORD_COLUMNS, type_of
from ..session import work_folder
from ..sources.tables import shipments
from .quality import write_table


def warehouse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, distinct and most common values of every warehouse column."""
    return profiling.profile_columns(shipments(spark, data_dir))


def compare_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions of the four layouts and what they read for one day or one ingestion hour."""
    cells = write_table(profiling.layout_cells(shipments(spark, data_dir)), work_folder(spark, "layout-cells"))
    return profiling.compare_layouts(cells)


def _profile_sql() -> str:
    parts = []
    for column in RECORD_COLUMNS:
        text = type_of(column) == "string"
        top = f"(SELECT {{}} FROM shipments WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"
        parts.append(
            f"SELECT '{column}' AS column, count(*) - count({column}) AS nulls, {f'''count_if(trim({column}, ' ') = '')''' if text else '0'} AS blanks, count(DISTINCT {column}) AS distinct_values, "
            f"coalesce({top.format('count(*)')}, 0) AS top_rows, {top.format(column) if text else 'NULL'} AS top_text, {'NULL' if text else top.format(column)}::DOUBLE AS top_number FROM shipments"
        )
    return " UNION ALL ".join(parts)


WAREHOUSE_PROFILE_SQL = _profile_sql()


def _layouts_sql() -> str:
    parts = []
    for layout, keys in profiling.LAYOUTS.items():
        means = []
        for name, wanted in (("day", profiling.DAY), ("hour", ["hour"])):
            same = " AND ".join(f"p.{k} IS NOT DISTINCT FROM l.{k}" for k in keys if k in wanted) or "true"
            reads = f"SELECT count(*) AS partitions, sum(n) AS rows FROM (SELECT DISTINCT {', '.join(wanted)} FROM hours) l JOIN {layout} p ON {same} GROUP BY {', '.join('l.' + k for k in wanted)}"
            means += [f"(SELECT avg({c}) FROM ({reads})) AS {name}_{c}" for c in ("partitions", "rows")]
        parts.append(f"SELECT '{layout}' AS layout, count(*) AS partitions, max(n) AS largest, {', '.join(means)} FROM {layout}")
    tables = ", ".join(f"{layout} AS (SELECT {', '.join(keys)}, count(*) AS n FROM hours GROUP BY ALL)" for layout, keys in profiling.LAYOUTS.items())
    return f"WITH hours AS (SELECT *, date_trunc('hour', ingestedAt) AS hour FROM shipments), {tables} " + " UNION ALL ".join(parts)


COMPARE_LAYOUTS_SQL = _layouts_sql()
