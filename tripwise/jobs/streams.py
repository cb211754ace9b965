"""Streaming jobs run over a tables folder until all current rows are processed.

Each job starts its stream with an available-now trigger on the table's
Parquet file, waits until every row present has been processed, and returns
the stream's output as read back. Run again with the same checkpoint folder,
a stream continues from where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.jobs.models import train_and_save_linear
from tripwise.models import stages as S
from tripwise.plans.monitoring import daily_errors
from tripwise.schema import EXPORT_SCHEMA
from tripwise.sources.csv_files import read_csv
from tripwise.sources.tables import PENDING_TRIPS, TRIP_DELIVERIES, TRIP_RECORDS, read_table, table_path
from tripwise.storage import file_glob, new_run_folder
from tripwise.streaming import streams as ST


def stream_clean_export(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous export of raw records to CSV, as read back after catching up."""
    run = new_run_folder(spark, "stream_clean_export")
    schema = read_table(spark, folder, TRIP_RECORDS).schema
    query = ST.start_export_stream(
        spark, file_glob(table_path(folder, TRIP_RECORDS)), schema, f"{run}/export", f"{run}/checkpoint"
    )
    ST.run_to_completion(query)
    return read_csv(spark, f"{run}/export", EXPORT_SCHEMA, escaped_breaks=True).select(*[f.name for f in EXPORT_SCHEMA.fields])


def stream_dedupe_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous de-duplication of raw records, as read back after catching up."""
    run = new_run_folder(spark, "stream_dedupe_trips")
    schema = read_table(spark, folder, TRIP_RECORDS).schema
    query = ST.start_dedupe_stream(
        spark, file_glob(table_path(folder, TRIP_RECORDS)), schema, f"{run}/distinct", f"{run}/checkpoint"
    )
    ST.run_to_completion(query)
    return spark.read.schema(schema).parquet(f"{run}/distinct")


def stream_score_pending_trips(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Continuous scoring of pending requests with the saved least-squares model.

    The pipeline saved at ``model_path`` is loaded once; without a path, one is
    fitted and saved first.
    """
    run = new_run_folder(spark, "stream_score_pending_trips")
    model_path = model_path or train_and_save_linear(spark, folder, f"{run}/model")
    model = S.load_model(model_path)
    schema = read_table(spark, folder, PENDING_TRIPS).schema
    query = ST.start_scoring_stream(
        spark, model, file_glob(table_path(folder, PENDING_TRIPS)), schema, f"{run}/scored", f"{run}/checkpoint"
    )
    ST.run_to_completion(query)
    return spark.read.parquet(f"{run}/scored")


def live_model_error(
    spark: SparkSession, folder: str, model_path: str | None = None, output: str | None = None
) -> DataFrame:
    """Daily error of the saved least-squares model on delivered trips, to see when it needs retraining.

    The pipeline saved at ``model_path`` is loaded; without a path, one is fitted on
    filtered trips and saved first. Scored deliveries and the stream's progress are
    kept under ``output`` or a new run folder; called again with the same folder, the
    job goes on from there.
    """
    run = output or new_run_folder(spark, "live_model_error")
    model = S.load_model(model_path or train_and_save_linear(spark, folder, f"{new_run_folder(spark, 'live_model')}/model"))
    schema = read_table(spark, folder, TRIP_DELIVERIES).schema
    query = ST.start_monitoring_stream(
        spark, model, file_glob(table_path(folder, TRIP_DELIVERIES)), schema, f"{run}/scored", f"{run}/checkpoint"
    )
    ST.run_to_completion(query)
    return daily_errors(spark.read.parquet(f"{run}/scored"))
