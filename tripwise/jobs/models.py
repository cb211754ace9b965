"""Duration model jobs: least squares, boosted trees, tuning, scoring, comparison.

Each job fits its model with the workflow runner (training rows only, split by
key hash), reports on the held-out rows, and releases the cached training
table before returning. Reports are a handful of numbers per model, so they
are computed, collected as one small row set and returned as a table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.time import local_time, parse_local_time
from tripwise.models import stages as S
from tripwise.operators import cleaning as C
from tripwise.operators.drift import distribution_drift
from tripwise.operators.splitting import is_test
from tripwise.operators.traffic import recent_traffic
from tripwise.plans import workflows as W
from tripwise.plans.ablation import DURATION_GROUPS, errors_without_groups
from tripwise.plans.backtest import monthly_backtest
from tripwise.plans.export import export_trips
from tripwise.plans.scoring import estimate_by_similar_trips, score_requests
from tripwise.schema import UNUSED_COLUMNS
from tripwise.sources.tables import FILTERED_TRIPS, PENDING_TRIPS, TRIP_RECORDS, read_table
from tripwise.storage import new_run_folder

#: What a request is compared by; the weekday stands for its indicators.
DRIFT_FEATURES = (
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "trip_distance",
    "pickup_month",
    "pickup_hour",
    "pickup_minute",
    "day_of_week",
)
#: Training and held-out rows of ``raw_gbt_duration_model``, in DuckDB SQL over trip_records.
RAW_MODEL_COUNTS_SQL = r"""
WITH distinct_trips AS (
    SELECT DISTINCT * EXCLUDE (medallion, hack_license, rate_code, store_and_fwd_flag) FROM trip_records
), kept AS (
    SELECT ('0x' || substr(md5('42:' || trip_id), 1, 8))::BIGINT % 100 >= 80 AS held_out
    FROM distinct_trips t
    WHERE NOT EXISTS (SELECT 1 FROM (SELECT unnest([t.trip_distance, t.pickup_longitude, t.pickup_latitude,
                                                    t.dropoff_longitude, t.dropoff_latitude]) AS x) WHERE x IS NULL OR isnan(x))
      AND vendor_id IS NOT NULL AND dropoff_datetime IS NOT NULL AND trip_time_in_secs IS NOT NULL
      AND passenger_count <> 0 AND trip_distance <> 0
      AND regexp_full_match(trim(pickup_datetime), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
      AND TRY_CAST(replace(trim(pickup_datetime), 'T', ' ') AS TIMESTAMP) IS NOT NULL
)
SELECT count(*) FILTER (NOT held_out) AS n_train, count(*) FILTER (held_out) AS n_test FROM kept
"""
#: Rows of ``raw_to_tuned_gbt`` in DuckDB SQL over trip_records; which of them are held out depends on the export's numbers.
EXPORTED_MODEL_COUNT_SQL = r"""
SELECT count(*) AS n_rows
FROM trip_records
WHERE trip_distance <> 0 AND NOT isnan(trip_distance)
  AND trip_time_in_secs > 60 AND trip_time_in_secs <= 7200
  AND passenger_count > 0 AND passenger_count <= 6
  AND pickup_latitude BETWEEN 40.4774 AND 40.9176 AND pickup_longitude BETWEEN -74.2591 AND -73.7004
  AND dropoff_latitude BETWEEN 40.4774 AND 40.9176 AND dropoff_longitude BETWEEN -74.2591 AND -73.7004
  AND regexp_full_match(trim(pickup_datetime), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
  AND TRY_CAST(replace(trim(pickup_datetime), 'T', ' ') AS TIMESTAMP) IS NOT NULL
"""
SUMMARY_SCHEMA = "n_train bigint, n_test bigint, rmse double, mae double, r2 double"


def _filtered(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FILTERED_TRIPS)


def _summary(result: W.FitResult) -> dict:
    row = result.summary().first()
    return row.asDict()


def _fit_and_summarise(df: DataFrame, wf: W.Workflow) -> tuple[W.FitResult, dict]:
    result = W.fit(df, wf)
    try:
        return result, _summary(result)
    finally:
        result.release()


def raw_model_rows(raw: DataFrame) -> DataFrame:
    """Raw records cleaned for the raw boosted-tree model, numbered after de-duplication.

    Drops the unused columns, removes repeated rows, keeps rows with no null
    or NaN, non-zero passengers and distance and a readable pickup time, then
    appends a unique id. The filters are row-wise, so Catalyst may run them
    before the de-duplication's shuffle.
    """
    rows = C.drop_columns(raw, UNUSED_COLUMNS)
    rows = C.drop_duplicate_rows(rows)
    rows = C.drop_null_rows(rows)
    rows = rows.where(
        C.nonzero("passenger_count")
        & C.nonzero("trip_distance")
        & local_time("pickup_datetime").isNotNull()
    )
    return C.move_column_first(C.add_row_id(rows, "id"), "id")


# ---- least squares -------------------------------------------------------


def linear_duration_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Least-squares duration model on filtered trips: hold-out size and error.

    The fitted pipeline is saved for scoring at ``model_path``, which must be new,
    or in a new run folder.
    """
    result, summary = _fit_and_summarise(_filtered(spark, folder), W.LINEAR)
    S.save_model(result.model, model_path or f"{new_run_folder(spark, 'linear_duration_model')}/model")
    return spark.createDataFrame([summary], SUMMARY_SCHEMA)


def linear_coefficients(result: W.FitResult) -> list[tuple[str, float]]:
    """Intercept and coefficients of the least-squares fit in the features' own units.

    The model sees features divided by their standard deviations, so each
    coefficient is divided by that deviation to undo the scaling (a constant
    feature, with deviation 0, gets 0).
    """
    scaler = result.model.stages[1]
    reg = result.model.stages[-1]
    std = scaler.std.toArray()
    coef = reg.coefficients.toArray()
    terms = [("intercept", float(reg.intercept))]
    for name, c, s in zip(result.workflow.features, coef, std):
        terms.append((name, float(c / s) if s != 0 else 0.0))
    return terms


def fit_linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares intercept and coefficients, one row per term."""
    result = W.fit(_filtered(spark, folder), W.LINEAR)
    try:
        terms = linear_coefficients(result)
    finally:
        result.release()
    return spark.createDataFrame(terms, "term string, coefficient double")


def predict(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out filtered trips with label and least-squares prediction."""
    result = W.fit(_filtered(spark, folder), W.LINEAR, persist=False)
    return result.held_out().select("id", F.col(S.LABEL).alias("label"), S.PREDICTION)


def _linear_metric(spark: SparkSession, folder: str, name: str) -> DataFrame:
    _, summary = _fit_and_summarise(_filtered(spark, folder), W.LINEAR)
    return spark.createDataFrame([(summary[name],)], f"{name} double")


def metric_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Root mean squared error of the least-squares model on held-out rows."""
    return _linear_metric(spark, folder, "rmse")


def metric_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute error of the least-squares model on held-out rows."""
    return _linear_metric(spark, folder, "mae")


def metric_r2(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient of determination of the least-squares model on held-out rows."""
    return _linear_metric(spark, folder, "r2")


def model_save_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Save the fitted least-squares pipeline, reload it and compare predictions.

    Both models score the held-out rows in a single pass; the result is the
    held-out count and the largest absolute prediction difference.
    """
    result = W.fit(_filtered(spark, folder), W.LINEAR)
    try:
        path = f"{new_run_folder(spark, 'model_save_reload')}/model"
        S.save_model(result.model, path)
        reloaded = S.load_model(path)
        test = result.prepared.where(F.col("is_test"))
        first = result.model.transform(test).select(
            "id", *result.workflow.features, F.col(S.PREDICTION).alias("p_saved")
        )
        both = reloaded.transform(first)
        row = both.agg(
            F.count(F.lit(1)).alias("n_test"),
            F.max(F.abs(F.col("p_saved") - F.col(S.PREDICTION))).alias("max_abs_diff"),
        ).first()
    finally:
        result.release()
    return spark.createDataFrame([tuple(row)], "n_test bigint, max_abs_diff double")


def score_pending_trips(
    spark: SparkSession, folder: str, model_path: str | None = None, output: str | None = None
) -> DataFrame:
    """Score pending trip requests with the saved least-squares model.

    The pipeline saved at ``model_path`` scores every request in one pass;
    without a path, one is fitted on filtered trips and saved first. The scored
    rows are written to ``output`` or a new run folder and returned as read back.
    """
    run = new_run_folder(spark, "score_pending_trips")
    model_path = model_path or train_and_save_linear(spark, folder, f"{run}/model")
    output = output or f"{run}/scored"
    scored = score_requests(S.load_model(model_path), read_table(spark, folder, PENDING_TRIPS))
    scored.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def similar_trip_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """A range of durations for each pending request, from the ten most similar past trips.

    Riders see the range, and a model's prediction far outside it deserves a second look.
    """
    return estimate_by_similar_trips(read_table(spark, folder, PENDING_TRIPS), _filtered(spark, folder))


def train_and_save_linear(spark: SparkSession, folder: str, path: str) -> str:
    """Fit the least-squares pipeline on filtered trips and save it to a new path."""
    result = W.fit(_filtered(spark, folder), W.LINEAR)
    try:
        S.save_model(result.model, path)
    finally:
        result.release()
    return path


# ---- boosted trees -------------------------------------------------------


def baseline_gbt_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Ten boosted trees on nine features of filtered trips, no range cleaning."""
    _, summary = _fit_and_summarise(_filtered(spark, folder), W.BASELINE_GBT)
    return spark.createDataFrame([summary], SUMMARY_SCHEMA)


def fit_gbt(spark: SparkSession, folder: str) -> DataFrame:
    """The ten baseline trees: index, weight, depth and leaf count per tree."""
    result = W.fit(_filtered(spark, folder), W.BASELINE_GBT)
    try:
        gbt = result.model.stages[-1]
        rows = [
            (i, float(w), int(t.depth), (int(t.numNodes) + 1) // 2)
            for i, (t, w) in enumerate(zip(gbt.trees, gbt.treeWeights))
        ]
    finally:
        result.release()
    return spark.createDataFrame(rows, "tree_index int, weight double, depth int, leaves int")


def write_raw_model_rows(raw: DataFrame, path: str) -> DataFrame:
    """Write the cleaned, numbered records to a new path and read them back.

    The numbers depend on how the rows were partitioned, so they are settled by
    writing them once. Training and later looks at a prediction then mean the same
    row by the same number.
    """
    rows = raw_model_rows(raw)
    rows.write.parquet(path)
    return raw.sparkSession.read.schema(rows.schema).parquet(path)


def raw_gbt_duration_model(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Boosted trees on cleaned raw records with calendar features.

    ``output``, which must be new, or a new run folder gets the cleaned and
    numbered rows as ``rows`` and the whole fitted pipeline as ``model``.
    """
    output = output or new_run_folder(spark, "raw_gbt_duration_model")
    result = W.fit(write_raw_model_rows(read_table(spark, folder, TRIP_RECORDS), f"{output}/rows"), W.RAW_GBT)
    try:
        S.save_model(result.model, f"{output}/model")
        summary = _summary(result)
    finally:
        result.release()
    return spark.createDataFrame([summary], SUMMARY_SCHEMA)


def importances(result: W.FitResult) -> list[tuple[str, float, int]]:
    """(feature, importance, rank) of a boosted-tree fit; ties keep feature order."""
    gbt = result.model.stages[-1]
    values = gbt.featureImportances.toArray()
    order = sorted(range(len(values)), key=lambda i: (-values[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return [(name, float(values[i]), rank[i]) for i, name in enumerate(result.workflow.features)]


IMPORTANCE_SCHEMA = "feature string, importance double, rank int"
TUNED_SCHEMA = (
    "n_train bigint, n_test bigint, rmse double, mae double, r2 double, "
    "best_max_depth int, best_max_iter int"
)


def tuned_gbt_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated boosted trees: hold-out error and the chosen grid point.

    Also writes the feature importances and saves the refit pipeline to a new
    run folder.
    """
    run = new_run_folder(spark, "tuned_gbt_duration_model")
    result = W.fit(_filtered(spark, folder), W.TUNED_GBT)
    try:
        depth, iters, _ = result.best_point()
        spark.createDataFrame(importances(result), IMPORTANCE_SCHEMA).write.parquet(f"{run}/importances")
        S.save_model(result.model, f"{run}/model")
        summary = _summary(result)
    finally:
        result.release()
    summary.update(best_max_depth=depth, best_max_iter=iters)
    return spark.createDataFrame([summary], TUNED_SCHEMA)


def cross_validate_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Mean three-fold RMSE of each depth x tree-count grid point."""
    result = W.fit(_filtered(spark, folder), W.TUNED_GBT)
    try:
        points = result.grid()
    finally:
        result.release()
    return W.points_frame(spark, points)


def select_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """The grid point with the lowest mean RMSE (refit on all training rows)."""
    result = W.fit(_filtered(spark, folder), W.TUNED_GBT)
    try:
        depth, iters, metric = result.best_point()
    finally:
        result.release()
    return spark.createDataFrame(
        [(depth, iters, metric)], "best_max_depth int, best_max_iter int, mean_rmse double"
    )


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity-based importance and rank of the tuned model's seven features."""
    result = W.fit(_filtered(spark, folder), W.TUNED_GBT)
    try:
        rows = importances(result)
    finally:
        result.release()
    return spark.createDataFrame(rows, IMPORTANCE_SCHEMA)


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out error of the four duration models side by side.

    The four fits are independent, so they run concurrently: while one
    model's small per-level jobs run, the others use the free task slots.
    """
    filtered = _filtered(spark, folder)
    raw = write_raw_model_rows(read_table(spark, folder, TRIP_RECORDS), f"{new_run_folder(spark, 'model_comparison')}/rows")
    runs = (
        ("linear", filtered, W.LINEAR),
        ("tuned_gbt", filtered, W.TUNED_GBT),
        ("raw_gbt", raw, W.RAW_GBT),
        ("baseline_gbt", filtered, W.BASELINE_GBT),
    )

    def run(item):
        name, df, wf = item
        _, s = _fit_and_summarise(df, wf)
        return (name, s["n_test"], s["rmse"], s["mae"], s["r2"])

    with ThreadPoolExecutor(max_workers=len(runs)) as pool:
        out = list(pool.map(run, runs))
    return spark.createDataFrame(out, "model string, n_test bigint, rmse double, mae double, r2 double")


def raw_to_tuned_gbt(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Export raw records to the filtered layout as CSV, then tune boosted trees on it.

    The export is written as ``export`` below ``output``, which must be new, or a
    new run folder, and read back; the fitted pipeline goes beside it as ``model``.
    Rows whose pickup time does not parse are left out before the tuned model's
    cleaning and features.
    """
    output = output or new_run_folder(spark, "raw_to_tuned_gbt")
    exported = export_trips(read_table(spark, folder, TRIP_RECORDS), f"{output}/export")
    rows = parse_local_time(exported, "pickup_datetime").where(F.col("pickup_datetime").isNotNull())
    result = W.fit(rows, W.TUNED_GBT)
    try:
        S.save_model(result.model, f"{output}/model")
        s = _summary(result)
    finally:
        result.release()
    return spark.createDataFrame(
        [(s["n_train"] + s["n_test"], s["n_test"], s["rmse"], s["mae"], s["r2"])],
        "n_rows bigint, n_test bigint, rmse double, mae double, r2 double",
    )


def holdout_error_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out error of the least-squares model per pickup weekday and hour.

    Shows where duration predictions fail: for each (day_of_week, pickup_hour)
    the held-out row count, RMSE, MAE and mean error (prediction minus label;
    positive when trips are predicted too long). The weekday rides along in
    the prepared rows, so scoring and grouping need no join; one grouped
    aggregate with at most 168 groups.
    """
    wf = replace(W.LINEAR, extra_columns=("day_of_week",))
    result = W.fit(_filtered(spark, folder), wf, persist=False)
    scored = result.held_out()
    err = F.col(S.PREDICTION) - F.col(S.LABEL)
    return scored.groupBy(
        F.col("day_of_week").cast("int").alias("day_of_week"),
        F.col("pickup_hour").cast("int").alias("pickup_hour"),
    ).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("mean_error"),
    )


def monthly_retraining_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Error per month of a least-squares model that knows only the months before, as in live use."""
    return monthly_backtest(_filtered(spark, folder))


def feature_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the least-squares model without each group of features, to see which ones are worth collecting.

    Recent traffic is among the groups, so trips with none before them are left out.
    """
    trips = _filtered(spark, folder)
    rows = C.clean_for_gbt(C.clean_for_linear(trips)).join(recent_traffic(trips).drop("recent_trips"), "id")
    names = [f for group in DURATION_GROUPS.values() for f in group]
    rows = C.drop_null_rows(W.with_features(rows, names), names)
    rows = rows.withColumn("is_test", is_test("id", W.LINEAR.seed, W.LINEAR.test_percent))
    return errors_without_groups(rows, DURATION_GROUPS, W.LINEAR.label, "is_test")


def request_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature of the pending requests has drifted from the duration model's training trips."""
    names = [*DRIFT_FEATURES]
    trips = W.with_features(C.clean_for_linear(_filtered(spark, folder)), names)
    trips = C.drop_null_rows(trips, names).where(~is_test("id", W.LINEAR.seed, W.LINEAR.test_percent))
    requests = W.with_features(read_table(spark, folder, PENDING_TRIPS), names)
    report = distribution_drift(trips, requests, names)
    return report.withColumnsRenamed({"n_before": "n_train", "n_after": "n_pending"})
