"""Trip-duration model workflows: one runner, four presets.

A workflow is a frozen description: cleaning rules, the time column to derive
calendar features from, the feature list (whose order fixes the vector
slots), the scaler, the regressor and an optional tuning grid. The runner

1. applies the cleaning rules as native filters (pushed to the scan),
2. derives the features in one projection,
3. drops rows with a null or NaN label or feature,
4. flags held-out rows and folds by an MD5 hash of the row key,
5. fits every fitted step (scaler included) on training rows only,
6. scores the held-out rows and reports counts and hold-out error.

The prepared table is narrow (key, label, features, flags) and is persisted
until the result is released. Boosted trees learn from bins of the features
(``models.binning``). A tuned workflow keeps them in blocks, which all folds, all
grid points and the last fit share (``models.boosting``).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions import features as FX
from tripwise.functions.time import local_time
from tripwise.models import stages as S
from tripwise.models.binning import BINS, quantile_bins
from tripwise.models.boosting import BinnedRows, Ensemble, bin_rows, boost, distinct_values, spark_model
from tripwise.models.metrics import error_aggregates
from tripwise.operators import cleaning as C
from tripwise.operators.splitting import fold_of, is_test

# Features of the least-squares model, in vector order; Sunday is the base
# day, so only six weekday indicators enter next to the intercept.
LINEAR_FEATURES = (
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "log_trip_distance",
    "pickup_month",
    "pickup_hour",
    "pickup_minute",
    "Day_Monday",
    "Day_Tuesday",
    "Day_Wednesday",
    "Day_Thursday",
    "Day_Friday",
    "Day_Saturday",
)

# The sixteen scaled linear-model features, with all seven weekday indicators.
LINEAR_SCALED_FEATURES = (
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "log_trip_distance",
    "pickup_month",
    "pickup_hour",
    "pickup_minute",
    "Day_Friday",
    "Day_Monday",
    "Day_Saturday",
    "Day_Sunday",
    "Day_Thursday",
    "Day_Tuesday",
    "Day_Wednesday",
)

# Features of the tuned boosted trees, in vector order.
TUNED_GBT_FEATURES = (
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "passenger_count",
    "weekend_hour_interaction",
)

# Features of the boosted trees trained on raw records.
RAW_GBT_FEATURES = (
    "trip_distance",
    "passenger_count",
    "pickup_hour",
    "day_of_week",
    "is_weekend",
)

# Features of the untuned baseline boosted trees.
BASELINE_GBT_FEATURES = (
    "trip_distance",
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "pickup_hour",
    "day_of_week",
    "is_weekend",
)


def _derived(ts: Column) -> dict[str, Callable[[], Column]]:
    out: dict[str, Callable[[], Column]] = {
        "pickup_hour": lambda: FX.pickup_hour(ts),
        "pickup_minute": lambda: FX.pickup_minute(ts),
        "pickup_month": lambda: FX.pickup_month(ts),
        "day_of_week": lambda: FX.day_of_week(ts),
        "is_weekend": lambda: FX.is_weekend(ts),
        "weekend_hour_interaction": lambda: FX.weekend_hour(ts),
        "log_trip_distance": lambda: FX.log_distance("trip_distance"),
    }
    for name, expr in FX.weekday_indicators(ts).items():
        out[name] = lambda e=expr: e
    return out


def with_features(df: DataFrame, names: Sequence[str], time_column: str = "pickup_datetime") -> DataFrame:
    """Append the derived features among ``names`` in one projection.

    Calendar parts come from ``time_column``; a text column is parsed as a
    local time first (unreadable texts give null features).
    """
    ts = F.col(time_column)
    if dict(df.dtypes).get(time_column) == "string":
        ts = local_time(time_column)
    derived = _derived(ts)
    new = {n: derived[n]() for n in names if n in derived and n not in df.columns}
    return df.withColumns(new) if new else df


@dataclass(frozen=True)
class Workflow:
    """Configuration of one duration model."""

    name: str
    features: tuple[str, ...]
    estimator: str  # "linear" or "gbt"
    scaler: str | None = None  # "standard", "min_max" or None
    cleaning: tuple[Callable[[DataFrame], DataFrame], ...] = ()
    key: str = "id"
    label: str = "trip_time_in_secs"
    time_column: str = "pickup_datetime"
    max_iter: int = 10
    max_depth: int = 5
    step_size: float = 0.1
    depths: tuple[int, ...] = ()
    iters: tuple[int, ...] = ()
    folds: int = 3
    seed: int = 42
    test_percent: int = 20
    cache_node_ids: bool = False
    #: Several features often split a handful of rows alike, and rounding would choose between them.
    min_leaf_rows: int = 20
    extra_columns: tuple[str, ...] = field(default=())

    @property
    def tuned(self) -> bool:
        return bool(self.depths) and bool(self.iters)


#: Training rows below which a task costs more to start than to run.
TASK_ROWS = 10_000
#: The same for rows in blocks of bins, of which a task reads many more in that time.
BLOCK_TASK_ROWS = 50_000

LINEAR = Workflow(
    name="linear",
    features=LINEAR_FEATURES,
    estimator="linear",
    scaler="standard",
    cleaning=(C.clean_for_linear,),
)

TUNED_GBT = Workflow(
    name="tuned_gbt",
    features=TUNED_GBT_FEATURES,
    estimator="gbt",
    scaler="min_max",
    cleaning=(C.clean_for_gbt,),
    depths=(5, 10),
    iters=(10, 20),
)

BASELINE_GBT = Workflow(
    name="baseline_gbt",
    features=BASELINE_GBT_FEATURES,
    estimator="gbt",
)

RAW_GBT = Workflow(
    name="raw_gbt",
    features=RAW_GBT_FEATURES,
    estimator="gbt",
    key="trip_id",
)


def prepare(df: DataFrame, wf: Workflow) -> DataFrame:
    """Clean, derive features, keep valid rows and flag the split and folds.

    Output columns: key, label (double), the features, ``is_test`` and
    ``fold`` (the fold of a training row; folds are only used when tuning).
    """
    rows = df
    for rule in wf.cleaning:
        rows = rule(rows)
    rows = with_features(rows, (*wf.features, *wf.extra_columns), wf.time_column)
    rows = rows.select(
        wf.key,
        F.col(wf.label).cast("double").alias(S.LABEL),
        *[F.col(f).cast("double").alias(f) for f in wf.features],
        *wf.extra_columns,
    )
    rows = C.drop_null_rows(rows, [S.LABEL, *wf.features])
    return rows.withColumns(
        {
            "is_test": is_test(wf.key, wf.seed, wf.test_percent),
            "fold": fold_of(wf.key, wf.folds, wf.seed),
        }
    )


def encoder(wf: Workflow, train: DataFrame) -> PipelineModel:
    """The fitted stages that turn a row's features into the vector that the regressor reads.

    The assembler keeps invalid values as NaN so that a saved model can score
    incomplete requests; training rows are already complete.
    """
    stages, columns = [], list(wf.features)
    if wf.estimator == "gbt":
        bins = quantile_bins(train, columns)
        stages, columns = [bins], bins.getOutputCols()
    stages.append(S.assembler(columns, S.FEATURES, handle_invalid="keep"))
    if wf.scaler == "standard":
        stages.append(S.standard_scaler(S.FEATURES, S.SCALED))
    elif wf.scaler == "min_max":
        # Spark infers how many zeros its samples hold, and may miss that there are any: binned features have none.
        stages.append(S.min_max_scaler(S.FEATURES, S.SCALED, lowest=1 / BINS if wf.estimator == "gbt" else 0.0))
    return Pipeline(stages=stages).fit(train)


def regressor(wf: Workflow) -> Estimator:
    """The unfitted regressor of a workflow."""
    vector = S.SCALED if wf.scaler else S.FEATURES
    if wf.estimator == "linear":
        return S.linear_regression(vector)
    if wf.estimator == "gbt":
        return S.gbt_regression(
            vector,
            wf.max_iter,
            wf.max_depth,
            wf.step_size,
            max_bins=BINS + 1,  # one for the zeros that Spark may suppose
            seed=wf.seed,
            cache_node_ids=wf.cache_node_ids,
            min_leaf_rows=wf.min_leaf_rows,
        )
    raise ValueError(f"unknown estimator {wf.estimator!r}")


@dataclass
class FitResult:
    """A fitted workflow: the model, the prepared rows and, if tuned, the search."""

    workflow: Workflow
    model: PipelineModel
    prepared: DataFrame
    cv_points: list[tuple[int, int, float]] = field(default_factory=list)

    def scored(self) -> DataFrame:
        """Every prepared row with its prediction."""
        return self.model.transform(self.prepared)

    def held_out(self) -> DataFrame:
        """Held-out rows with their predictions."""
        return self.model.transform(self.prepared.where(F.col("is_test")))

    def summary(self) -> DataFrame:
        """One row: n_train, n_test, rmse, mae, r2 (error over held-out rows).

        Only held-out rows are scored; the training rows are just counted, so
        the model is not run over the 80% of rows whose predictions no report
        uses.
        """
        n_train = self.prepared.where(~F.col("is_test")).count()
        return self.held_out().agg(*error_aggregates(S.LABEL, S.PREDICTION)).select(
            F.lit(n_train).cast("bigint").alias("n_train"),
            F.col("n_test").cast("bigint").alias("n_test"),
            "rmse",
            "mae",
            "r2",
        )

    def grid(self) -> list[tuple[int, int, float]]:
        """(max_depth, max_iter, mean RMSE) per grid point, by depth then tree count."""
        return list(self.cv_points)

    def best_point(self) -> tuple[int, int, float]:
        """Grid point with the lowest mean RMSE; ties to smaller depth, then fewer trees."""
        return best_point(self.cv_points)

    def release(self) -> None:
        self.prepared.unpersist()


def best_point(points: Sequence[tuple[int, int, float]]) -> tuple[int, int, float]:
    """Lowest mean RMSE; ties go to the smaller depth, then to fewer trees."""
    return min(points, key=lambda t: (t[2], t[0], t[1]))


def _ensemble(wf: Workflow, trees: int, depth: int, left_out: int | None = None) -> Ensemble:
    return Ensemble(trees, depth, left_out, wf.step_size, wf.min_leaf_rows)


def cross_validate(rows: BinnedRows, wf: Workflow) -> list[tuple[int, int, float]]:
    """Mean k-fold RMSE of every (depth, tree count) point of the workflow's grid.

    For each fold and depth one ensemble with the largest tree count is grown on
    the other folds. Boosting is sequential, so its first ``k`` trees are exactly
    those of a fit with ``k`` trees, and their error on the held fold is the grid
    point's. All ensembles grow side by side and share every pass over the rows.
    """
    counts, depths = sorted(set(wf.iters)), sorted(set(wf.depths))
    tasks = [(depth, fold) for depth in depths for fold in range(wf.folds)]
    _, errors = boost(rows, [_ensemble(wf, max(counts), depth, fold) for depth, fold in tasks])
    points = []
    for depth in depths:
        for k in counts:
            scores = [found[k - 1] for (d, _), found in zip(tasks, errors) if d == depth]
            points.append((depth, k, sum(scores) / len(scores)))
    return points


def _persist(rows: DataFrame) -> DataFrame:
    """Keep rows for several passes, in partitions that are neither too few for the cores nor tiny.

    Only small tables, of about ``TASK_ROWS`` rows a core, change their partitions; a
    large one keeps those that it was read or shuffled in.
    """
    kept = rows.persist(StorageLevel.MEMORY_AND_DISK)
    wanted = max(1, math.ceil(kept.count() / TASK_ROWS))
    spread = min(wanted, kept.sparkSession.sparkContext.defaultParallelism)
    partitions = kept.rdd.getNumPartitions()
    if spread <= partitions <= wanted:
        return kept
    fitted = kept.coalesce(wanted) if partitions > wanted else kept.repartition(spread)
    fitted = fitted.persist(StorageLevel.MEMORY_AND_DISK)
    fitted.count()
    kept.unpersist()
    return fitted


def encode_training_rows(prepared: DataFrame, wf: Workflow) -> tuple[PipelineModel, DataFrame]:
    """The fitted encoder, and the training rows as label, fold and vector."""
    train = prepared.where(~F.col("is_test"))
    stages = encoder(wf, train)
    vector = S.SCALED if wf.scaler else S.FEATURES
    return stages, stages.transform(train).select(S.LABEL, "fold", vector)


def fit(df: DataFrame, wf: Workflow, persist: bool = True) -> FitResult:
    """Prepare the rows and fit the workflow's model on the training rows.

    A tuned workflow is cross-validated on the training rows' folds, then the
    best grid point is refit on all training rows.
    """
    prepared = prepare(df, wf)
    if persist:
        prepared = _persist(prepared)
    encoded, points = None, []
    try:
        stages, encoded = encode_training_rows(prepared, wf)
        if wf.tuned:
            last, points = _tuned_trees(stages, encoded, wf)
        else:
            if wf.estimator == "gbt":
                encoded = _persist(encoded)
            last = regressor(wf).fit(encoded)
        return FitResult(wf, PipelineModel([*stages.stages, last]), prepared, points)
    except BaseException:
        prepared.unpersist()
        raise
    finally:
        if encoded is not None:
            encoded.unpersist()


def _bin_values(spark: SparkSession, stages: PipelineModel, wf: Workflow) -> list[list[float]]:
    """What the encoder of boosted trees makes of each feature's bins, in order."""
    starts = [list(splits)[:-1] for splits in stages.stages[0].getSplitsArray()]
    rows = [tuple(column[min(i, len(column) - 1)] for column in starts) for i in range(max(map(len, starts)))]
    firsts = spark.createDataFrame(rows, ", ".join(f"`{name}` double" for name in wf.features))
    return distinct_values(stages.transform(firsts), S.SCALED if wf.scaler else S.FEATURES)


def _tuned_trees(
    stages: PipelineModel, encoded: DataFrame, wf: Workflow
) -> tuple[GBTRegressionModel, list[tuple[int, int, float]]]:
    """The best grid point's boosted trees on all training rows, and the errors of the grid."""
    values = _bin_values(encoded.sparkSession, stages, wf)
    rows = bin_rows(encoded, S.SCALED if wf.scaler else S.FEATURES, S.LABEL, "fold", BLOCK_TASK_ROWS, values)
    try:
        points = cross_validate(rows, wf)
        depth, iters, _ = best_point(points)
        [trees], _ = boost(rows, [_ensemble(wf, iters, depth)])
        return spark_model(encoded.sparkSession, regressor(replace(wf, max_depth=depth, max_iter=iters)), trees, rows), points
    finally:
        rows.release()


def points_frame(spark: SparkSession, points: Sequence[tuple[int, int, float]]) -> DataFrame:
    """Grid points as a table: max_depth, max_iter, mean_rmse."""
    return spark.createDataFrame(
        [(d, i, m) for d, i, m in points], "max_depth int, max_iter int, mean_rmse double"
    )
