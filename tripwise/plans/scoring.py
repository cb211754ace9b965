"""Scoring trip requests, with a saved duration pipeline or by similar past trips.

The saved pipeline carries its feature assembly and scaling, so scoring is a
single projection over the requests: derive the features, run the stages,
and null the prediction where any feature is null or NaN. There is no
shuffle; the fitted parameters travel with the tasks.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions.features import is_weekend, pickup_hour
from tripwise.models import stages as S
from tripwise.operators.cleaning import all_valid, clean_for_gbt, filter_bounding_box
from tripwise.operators.nearest import nearest_rows
from tripwise.plans import workflows as W


def score_requests(
    model: PipelineModel,
    requests: DataFrame,
    features: tuple[str, ...] = W.LINEAR_FEATURES,
    keep: tuple[str, ...] = ("request_id", "received_at"),
    time_column: str = "pickup_datetime",
) -> DataFrame:
    """One row per request: the ``keep`` columns and ``prediction``.

    The prediction is the model's value, not clamped, or null when a feature
    is missing or NaN.
    """
    rows = W.with_features(requests, features, time_column)
    rows = rows.select(*keep, *[F.col(f).cast("double").alias(f) for f in features])
    rows = rows.withColumn("_complete", all_valid(rows, features))
    scored = model.transform(rows)
    return scored.select(
        *keep, F.when(F.col("_complete"), F.col(S.PREDICTION)).alias("prediction")
    )


#: A degree of latitude is about 4/3 as long as one of longitude in the city. In these units, of a few
#: centimetres, both count alike.
_UNITS = {"latitude": 4, "longitude": 3}
_ENDS = tuple(f"{end}_{axis}" for end in ("pickup", "dropoff") for axis in _UNITS)


def _located(rides: DataFrame) -> DataFrame:
    """Rides with their hour of day, weekend flag and endpoints in whole units of length."""
    ends = {f"at_{c}": (F.round(F.col(c) * 1_000_000) * _UNITS[c.split("_")[1]]).cast("long") for c in _ENDS}
    return rides.withColumns({"hour": pickup_hour("pickup_datetime"), "weekend": is_weekend("pickup_datetime"), **ends})


def estimate_by_similar_trips(requests: DataFrame, trips: DataFrame, k: int = 10) -> DataFrame:
    """Median, shortest and longest duration of the ``k`` past trips most similar to each request.

    Only trips that pass the boosted-tree cleaning rules count, at the same hour of day
    and likewise on a weekend or not. The most similar are those whose endpoints lie
    nearest; ties go to the lower id. Returns a row per request, with no durations where
    there is nothing to compare: no pickup time, an endpoint missing or outside the
    city, or no trip at that hour.
    """
    within, axes = ["hour", "weekend"], [f"at_{c}" for c in _ENDS]
    asked = _located(requests).select("request_id", "received_at", *within, *axes, *_ENDS)
    past = _located(clean_for_gbt(trips)).select("id", "trip_time_in_secs", *within, *axes)
    similar = nearest_rows(filter_bounding_box(asked), past, within, axes, "id", k).groupBy(*within, *axes).agg(
        F.count("*").alias("similar_trips"),
        F.median("trip_time_in_secs").alias("median_secs"),
        F.min("trip_time_in_secs").alias("shortest_secs"),
        F.max("trip_time_in_secs").alias("longest_secs"),
    )
    return asked.join(similar, [*within, *axes], "left").select(
        "request_id",
        "received_at",
        F.coalesce("similar_trips", F.lit(0)).cast("bigint").alias("similar_trips"),
        "median_secs",
        "shortest_secs",
        "longest_secs",
    )
