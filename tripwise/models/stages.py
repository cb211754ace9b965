"""Feature vectors, scalers and regressors as stock Spark ML stages.

Fitted state lives in ``pyspark.ml`` models, gathered in a ``PipelineModel``
so that feature assembly and scaling are saved and reloaded with the
regressor. Every fit is a distributed aggregation (column statistics, the
normal equations, tree histograms); only the small fitted parameters reach
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import MinMaxScaler, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.operators.cleaning import all_valid

FEATURES = "features"
SCALED = "scaled_features"
LABEL = "label"
PREDICTION = "prediction"


def assembler(columns: Sequence[str], output: str = FEATURES, handle_invalid: str = "error") -> VectorAssembler:
    """Pack numeric columns, in order, into one vector column.

    With ``handle_invalid='error'`` a null or NaN input raises instead of
    passing on; ``'keep'`` writes NaN into the vector.
    """
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid=handle_invalid)


def assemble_features(df: DataFrame, columns: Sequence[str], output: str = FEATURES) -> DataFrame:
    """Rows with every feature valid, plus the assembled vector.

    Rows with a null or NaN feature are left out first, as a vector cannot
    hold them; the assembler still rejects any that get through.
    """
    valid = df.where(all_valid(df, columns))
    return assembler(columns, output, "error").transform(valid)


def as_array(vector_column: str) -> F.Column:
    """A vector column as ``array<double>``, for tables and files."""
    return vector_to_array(F.col(vector_column), "float64")


def standard_scaler(input_col: str = FEATURES, output: str = SCALED) -> StandardScaler:
    """x / sample standard deviation per feature, without centring; s = 0 gives 0."""
    return StandardScaler(inputCol=input_col, outputCol=output, withMean=False, withStd=True)


def min_max_scaler(input_col: str = FEATURES, output: str = SCALED, lowest: float = 0.0) -> MinMaxScaler:
    """(x - min) / (max - min) per feature into [``lowest``, 1]; max = min gives the middle."""
    return MinMaxScaler(inputCol=input_col, outputCol=output, min=lowest, max=1.0)


def linear_regression(features_col: str = SCALED) -> LinearRegression:
    """Ordinary least squares with an intercept (no penalty).

    Solved through the normal equations: one distributed pass sums the
    feature cross-products, the driver solves a features-by-features system.
    """
    return LinearRegression(
        featuresCol=features_col,
        labelCol=LABEL,
        predictionCol=PREDICTION,
        fitIntercept=True,
        regParam=0.0,
        elasticNetParam=0.0,
        solver="auto",
    )


def gbt_regression(
    features_col: str = FEATURES,
    max_iter: int = 10,
    max_depth: int = 5,
    step_size: float = 0.1,
    max_bins: int = 32,
    seed: int = 42,
    cache_node_ids: bool = False,
    min_leaf_rows: int = 1,
) -> GBTRegressor:
    """Gradient-boosted regression trees under squared error; no leaf holds fewer than ``min_leaf_rows`` rows.

    ``cache_node_ids`` keeps each row's tree node in a cached column instead
    of walking the tree from the root at every level; on large inputs with
    deep trees it saves work per level (with the checkpoint folder cutting the
    lineage every 10 trees), on small ones it only adds overhead.
    """
    return GBTRegressor(
        featuresCol=features_col,
        labelCol=LABEL,
        predictionCol=PREDICTION,
        maxIter=max_iter,
        maxDepth=max_depth,
        stepSize=step_size,
        maxBins=max_bins,
        minInstancesPerNode=min_leaf_rows,
        seed=seed,
        lossType="squared",
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        cacheNodeIds=cache_node_ids,
        checkpointInterval=10,
    )


def rmse_evaluator() -> RegressionEvaluator:
    return RegressionEvaluator(labelCol=LABEL, predictionCol=PREDICTION, metricName="rmse")


def cross_validator(
    pipeline: Pipeline,
    gbt: GBTRegressor,
    depths: Sequence[int],
    iters: Sequence[int],
    fold_col: str,
    folds: int,
    seed: int = 42,
    parallelism: int = 4,
) -> CrossValidator:
    """k-fold cross-validation of a pipeline over tree depth x tree count.

    Folds come from ``fold_col`` (a key hash), not from a random draw, so
    they do not depend on the layout. Grid points are ordered by depth, then
    tree count; the lowest mean RMSE wins and ties go to the earlier point.
    ``parallelism`` fits run at once, which keeps a cluster busy while each
    fit's per-level jobs are small.
    """
    grid = ParamGridBuilder().addGrid(gbt.maxDepth, list(depths)).addGrid(gbt.maxIter, list(iters)).build()
    return CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=rmse_evaluator(),
        numFolds=folds,
        foldCol=fold_col,
        seed=seed,
        parallelism=parallelism,
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline to a new path; an existing path makes it fail."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
