"""Parquet trip tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_RECORDS = "trip_records"
FILTERED_TRIPS = "filtered_trips"
TRIP_CSV_LINES = "trip_csv_lines"
PENDING_TRIPS = "pending_trips"
TRIP_DELIVERIES = "trip_deliveries"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; filters and column choices later reach this scan."""
    return spark.read.parquet(table_path(folder, name))
