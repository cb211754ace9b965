"""CSV jobs: header checks, typed ingestion with quarantine, scans, export, sink.

Raw CSV arrives as a line table (``trip_csv_lines``: file_name, line_no,
line). The readers here parse it in place with Spark column functions; the
export and the sink write real CSV files and read them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.plans.export import export_trips
from tripwise.schema import FILTERED_COLUMNS, FILTERED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from tripwise.sources import archive as A
from tripwise.sources import csv_files, csv_lines
from tripwise.sources.tables import FILTERED_TRIPS, TRIP_CSV_LINES, TRIP_RECORDS, read_table
from tripwise.storage import new_run_folder

# Numeric columns of the raw layout whose unreadable cells reject a line.
RAW_TYPE_CHECKED = (
    "trip_id",
    "passenger_count",
    "trip_time_in_secs",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRIP_CSV_LINES)


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each CSV file's header against its layout ('raw/' files raw, others filtered)."""
    return csv_lines.classify_headers(
        _lines(spark, folder),
        [("raw/", "raw", RAW_COLUMNS)],
        ("filtered", FILTERED_COLUMNS),
    )


def trim_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every header name of every CSV file, as given and trimmed."""
    return csv_lines.header_names(_lines(spark, folder))


def _write_report(df: DataFrame, spark: SparkSession, job: str, what: str) -> str:
    path = f"{new_run_folder(spark, job)}/{what}"
    df.write.mode("errorifexists").parquet(path)
    return path


def csv_scan_declared_glob(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV files matching ``raw/*.csv`` read with the declared raw layout.

    Files whose header does not match are skipped and listed in a report
    written to a new run folder.
    """
    lines = csv_lines.select_files(_lines(spark, folder), "raw/*.csv")
    parsed = csv_lines.parse_lines(lines, RAW_SCHEMA)
    _write_report(parsed.rejected_files, spark, "csv_scan_declared_glob", "rejected_files")
    return parsed.rows


def csv_scan_multi_file(spark: SparkSession, folder: str) -> DataFrame:
    """Every filtered CSV file read as one table with the declared filtered layout.

    Files whose header does not match are skipped and listed in a report.
    """
    lines = csv_lines.select_prefix(_lines(spark, folder), "filtered/")
    parsed = csv_lines.parse_lines(lines, FILTERED_SCHEMA)
    _write_report(parsed.rejected_files, spark, "csv_scan_multi_file", "rejected_files")
    return parsed.rows


def _route_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write accepted lines as typed rows and rejected ones as text with their reason; list both as read back."""
    spark, place = lines.sparkSession, ["file_name", "line_no"]
    lines.where("reason is null").drop("reason", "line").write.mode("errorifexists").parquet(f"{folder}/accepted")
    lines.where("reason is not null").select(*place, "reason", "line").write.mode("errorifexists").parquet(f"{folder}/quarantine")
    accepted = spark.read.parquet(f"{folder}/accepted").select(*place, F.lit(None).cast("string").alias("reason"))
    return accepted.union(spark.read.parquet(f"{folder}/quarantine").select(*place, "reason"))


def csv_ingest_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Typed ingestion of the raw CSV files with a quarantine of unreadable lines.

    Accepted lines are written as typed rows and rejected lines, with their
    text and reason ('header', 'width' or 'type'), to a quarantine table, under
    ``output`` or a new run folder. Returns file_name, line_no and reason for every
    non-blank data line, read back from the two tables.
    """
    lines = csv_lines.select_prefix(_lines(spark, folder), "raw/")
    parsed = csv_lines.parse_lines(lines, RAW_SCHEMA, RAW_TYPE_CHECKED)
    out = output or new_run_folder(spark, "csv_ingest_quarantine")
    return _route_lines(parsed.lines, out)


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """One CSV file (or folder of files) read with a header and inferred types."""
    return csv_files.read_csv_inferred(spark, path)


def csv_sink(spark: SparkSession, folder: str, num_files: int | None = None) -> DataFrame:
    """Write filtered trips as CSV to a new folder and read them back exactly."""
    path = f"{new_run_folder(spark, 'csv_sink')}/trips"
    csv_files.write_csv(read_table(spark, folder, FILTERED_TRIPS), path, num_files)
    return csv_files.read_csv(spark, path, FILTERED_SCHEMA, escaped_breaks=True)


def clean_export(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records exported to the filtered layout as CSV, as read back."""
    path = f"{new_run_folder(spark, 'clean_export')}/export"
    return export_trips(read_table(spark, folder, TRIP_RECORDS), path)


def csv_file_quarantine(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Typed ingestion with quarantine of the raw CSV files under ``root/raw/``.

    The files are landed as a numbered line table and parsed like
    :func:`csv_ingest_quarantine`; accepted and quarantined lines are written
    under ``output`` or a new run folder. Returns file_name (relative to
    ``root``), line_no and reason for every non-blank data line.
    """
    lines = csv_lines.read_lines(spark, f"{root.rstrip('/')}/raw/*", root)
    parsed = csv_lines.parse_lines(lines, RAW_SCHEMA, RAW_TYPE_CHECKED)
    out = output or new_run_folder(spark, "csv_file_quarantine")
    return _route_lines(parsed.lines, out)


def monthly_trip_archive(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """File the raw CSV trips under the month in which they began, so that training reads only the months it needs.

    Files that the archive already holds are skipped. Returns the trips and source
    files of each archived month.
    """
    archive = archive or f"{new_run_folder(spark, 'monthly_trip_archive')}/archive"
    lines = csv_lines.select_files(_lines(spark, folder), "raw/*.csv")
    readable = csv_lines.parse_lines(lines, RAW_SCHEMA, type_checked=()).lines.where("reason is null")
    A.deliver(readable.select("file_name", *RAW_COLUMNS), archive)
    trips = A.read_archive(spark, archive, RAW_SCHEMA)
    return trips.groupBy("month").agg(F.count("*").alias("trips"), F.count_distinct("file_name").alias("files"))
