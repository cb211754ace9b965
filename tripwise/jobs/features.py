"""Feature jobs over filtered trips: calendar parts, vectors, scaling, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions import features as FX
from tripwise.models import stages as S
from tripwise.operators import cleaning as C
from tripwise.operators.traffic import recent_traffic
from tripwise.plans import workflows as W
from tripwise.sources.tables import FILTERED_TRIPS, read_table


def _filtered(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FILTERED_TRIPS)


def feature_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup hour of day (0-23) per filtered trip."""
    return _filtered(spark, folder).select("id", FX.pickup_hour("pickup_datetime").alias("pickup_hour"))


def feature_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup minute of the hour (0-59) per filtered trip."""
    return _filtered(spark, folder).select("id", FX.pickup_minute("pickup_datetime").alias("pickup_minute"))


def feature_month(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup month (1-12) per filtered trip."""
    return _filtered(spark, folder).select("id", FX.pickup_month("pickup_datetime").alias("pickup_month"))


def feature_day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup weekday per filtered trip, 1 = Sunday ... 7 = Saturday."""
    return _filtered(spark, folder).select("id", FX.day_of_week("pickup_datetime").alias("day_of_week"))


def feature_is_weekend(spark: SparkSession, folder: str) -> DataFrame:
    """1 for trips picked up on Saturday or Sunday, else 0."""
    return _filtered(spark, folder).select("id", FX.is_weekend("pickup_datetime").alias("is_weekend"))


def feature_weekend_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup hour on weekends, 0 on weekdays."""
    return _filtered(spark, folder).select(
        "id", FX.weekend_hour("pickup_datetime").alias("weekend_hour_interaction")
    )


def feature_weekday_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Seven 0/1 weekday indicator columns per filtered trip."""
    indicators = FX.weekday_indicators("pickup_datetime")
    return _filtered(spark, folder).select("id", *[indicators[n].alias(n) for n in FX.WEEKDAY_NAMES])


def feature_log_distance(spark: SparkSession, folder: str) -> DataFrame:
    """ln(trip_distance + 1) per filtered trip."""
    return _filtered(spark, folder).select("id", FX.log_distance("trip_distance").alias("log_trip_distance"))


def trip_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar and distance feature of each filtered trip in one table."""
    df = FX.with_calendar_features(_filtered(spark, folder), "pickup_datetime")
    return df.select("id", *FX.CALENDAR_FEATURES)


def select_features_label(spark: SparkSession, folder: str) -> DataFrame:
    """The model table: the tuned model's feature vector (as an array) and the label."""
    rows = W.with_features(_filtered(spark, folder), W.TUNED_GBT_FEATURES)
    rows = rows.select(
        *[F.col(f).cast("double").alias(f) for f in W.TUNED_GBT_FEATURES],
        F.col("trip_time_in_secs").cast("double").alias("label"),
    )
    rows = C.drop_null_rows(rows, ["label", *W.TUNED_GBT_FEATURES])
    assembled = S.assemble_features(rows, W.TUNED_GBT_FEATURES)
    return assembled.select(S.as_array(S.FEATURES).alias("features"), "label")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The nine baseline features of each complete filtered trip as one ordered array."""
    rows = W.with_features(_filtered(spark, folder), W.BASELINE_GBT_FEATURES)
    rows = rows.select("id", *[F.col(f).cast("double").alias(f) for f in W.BASELINE_GBT_FEATURES])
    assembled = S.assemble_features(rows, W.BASELINE_GBT_FEATURES)
    return assembled.select("id", S.as_array(S.FEATURES).alias("features"))


def cast_label(spark: SparkSession, folder: str) -> DataFrame:
    """The duration label as a 32-bit float (exact up to 2^24)."""
    return _filtered(spark, folder).select("id", F.col("trip_time_in_secs").cast("float").alias("label"))


def _model_rows(spark: SparkSession, folder: str, wf: W.Workflow, features) -> DataFrame:
    wf_all = W.Workflow(
        name=wf.name, features=tuple(features), estimator=wf.estimator, cleaning=wf.cleaning
    )
    prepared = W.prepare(_filtered(spark, folder), wf_all)
    return prepared.drop("is_test", "fold")


def scale_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned model's seven features rescaled into [0, 1] over the cleaned rows."""
    rows = S.assemble_features(_model_rows(spark, folder, W.TUNED_GBT, W.TUNED_GBT_FEATURES), W.TUNED_GBT_FEATURES)
    model = S.min_max_scaler(S.FEATURES, S.SCALED).fit(rows)
    return model.transform(rows).select("id", S.as_array(S.SCALED).alias("scaled"))


def scale_standard(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen linear-model features divided by their sample standard deviations."""
    features = W.LINEAR_SCALED_FEATURES
    rows = S.assemble_features(_model_rows(spark, folder, W.LINEAR, features), features)
    model = S.standard_scaler(S.FEATURES, S.SCALED).fit(rows)
    return model.transform(rows).select("id", S.as_array(S.SCALED).alias("scaled"))


def min_max_fit_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted minimum and maximum of each tuned-model feature, one row per feature."""
    rows = S.assemble_features(_model_rows(spark, folder, W.TUNED_GBT, W.TUNED_GBT_FEATURES), W.TUNED_GBT_FEATURES)
    model = S.min_max_scaler(S.FEATURES, S.SCALED).fit(rows)
    lo, hi = model.originalMin.toArray(), model.originalMax.toArray()
    out = [(f, i + 1, float(lo[i]), float(hi[i])) for i, f in enumerate(W.TUNED_GBT_FEATURES)]
    return spark.createDataFrame(out, "feature string, position int, min double, max double")


def standard_fit_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted sample standard deviation of each linear-model feature."""
    features = W.LINEAR_SCALED_FEATURES
    rows = S.assemble_features(_model_rows(spark, folder, W.LINEAR, features), features)
    model = S.standard_scaler(S.FEATURES, S.SCALED).fit(rows)
    std = model.std.toArray()
    out = [(f, i + 1, float(std[i])) for i, f in enumerate(features)]
    return spark.createDataFrame(out, "feature string, position int, std double")


def recent_traffic_features(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that ended in the hour before each pickup, and their pace: the traffic known when a ride begins."""
    return recent_traffic(read_table(spark, folder, FILTERED_TRIPS))
