"""Reading the project's Parquet tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("shipments", "shipment_lines", "send_outcomes", "mart_lines", "saved_searches", "file_deliveries")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipments")


def shipment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipment_lines")


def send_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "send_outcomes")


def mart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mart_lines")


def saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_searches")


def file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_deliveries")
