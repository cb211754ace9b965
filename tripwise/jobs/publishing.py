"""A training run whose tables and model later jobs find by name, in a folder that the caller chooses."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.time import local_time
from tripwise.jobs.models import linear_coefficients
from tripwise.models import stages as S
from tripwise.operators import cleaning as C
from tripwise.plans import workflows as W
from tripwise.plans.scoring import score_requests
from tripwise.schema import ENDPOINTS
from tripwise.sources.tables import PENDING_TRIPS, TRIP_RECORDS, read_table
from tripwise.storage import new_run_folder

#: What a run leaves in its folder, and the column of predictions where there is one.
OUTPUTS = {
    "clean_trips": None,
    "quarantine": None,
    "model": None,
    "coefficients": None,
    "holdout_predictions": S.PREDICTION,
    "scored_requests": "prediction",
}


def train_and_publish(raw: DataFrame, output: str) -> None:
    """Write clean trips, quarantined trips, the fitted pipeline, its coefficients and its hold-out predictions.

    Repeated rows are removed first. An earlier run in the same folder makes this fail.
    """
    spark = raw.sparkSession
    complete = C.all_valid(raw, ["passenger_count", *(c for pair in ENDPOINTS for c in pair)])
    fit = C.in_range(**C.DURATION_NARROW) & C.in_range(**C.DISTANCE_RANGE) & local_time("pickup_datetime").isNotNull()
    good = F.coalesce(complete & fit, F.lit(False))
    C.drop_duplicate_rows(raw.where(good)).write.parquet(f"{output}/clean_trips")
    C.drop_duplicate_rows(raw.where(~good)).write.parquet(f"{output}/quarantine")
    result = W.fit(spark.read.parquet(f"{output}/clean_trips"), replace(W.LINEAR, key="trip_id"))
    try:
        S.save_model(result.model, f"{output}/model")
        terms = spark.createDataFrame(linear_coefficients(result), "term string, coefficient double")
        terms.coalesce(1).write.parquet(f"{output}/coefficients")
        held_out = result.held_out().select("trip_id", F.col(S.LABEL).alias("label"), S.PREDICTION)
        held_out.write.parquet(f"{output}/holdout_predictions")
    finally:
        result.release()


def score_with_published(requests: DataFrame, output: str) -> None:
    """Score requests with the model of an earlier run, and keep the scores in its folder."""
    score_requests(S.load_model(f"{output}/model"), requests).write.parquet(f"{output}/scored_requests")


def published_outputs(spark: SparkSession, output: str) -> DataFrame:
    """Where each output of a run lies, its rows and its mean prediction, as read back."""
    found = []
    for name, prediction in OUTPUTS.items():
        path = f"{output}/{name}"
        rows = mean = None
        if name != "model":
            mean_of = F.avg(prediction) if prediction else F.lit(None).cast("double")
            rows, mean = spark.read.parquet(path).agg(F.count("*"), mean_of).first()
        found.append((name, path, rows, mean))
    return spark.createDataFrame(found, "output string, path string, row_count bigint, mean_prediction double")


def published_training_run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Train on raw trips and score the pending requests, all kept under ``output`` or a new run folder."""
    output = output or new_run_folder(spark, "published_training_run")
    train_and_publish(read_table(spark, folder, TRIP_RECORDS), output)
    score_with_published(read_table(spark, folder, PENDING_TRIPS), output)
    return published_outputs(spark, output)
