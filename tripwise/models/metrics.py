"""Hold-out error of duration predictions as one aggregate pass.

RMSE, MAE and R² share a single scan instead of three evaluator jobs. Every
value is null when there are no rows, and R² is null when the label is
constant; R² = 1 - SSE / SST is not the squared correlation and can be
negative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def error_aggregates(label: Column | str, prediction: Column | str, where: Column | None = None) -> list[Column]:
    """Aggregate columns n_test, rmse, mae, r2 over rows where ``where`` holds."""
    y = _col(label).cast("double")
    p = _col(prediction).cast("double")
    if where is not None:
        y = F.when(where, y)
        p = F.when(where, p)
    err = y - p
    n = F.count(err)
    sse = F.sum(err * err)
    sst = F.var_pop(F.when(err.isNotNull(), y)) * n
    return [
        n.alias("n_test"),
        F.sqrt(F.try_divide(sse, n)).alias("rmse"),
        F.try_divide(F.sum(F.abs(err)), n).alias("mae"),
        (F.lit(1.0) - F.try_divide(sse, F.when(sst > 0, sst))).alias("r2"),
    ]


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n_test, rmse, mae, r2 over all rows of ``df``."""
    return df.agg(*error_aggregates(label, prediction))
