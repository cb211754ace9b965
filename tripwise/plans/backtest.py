"""Retrain a least-squares model every month on the past, and measure it on the month itself.

A least-squares fit needs only the sums of products of its columns. They are
taken per month in one pass, added up over the months before each month, and all
months are scored in a second pass, however many models that makes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.models.least_squares import design, product_sums, solve
from tripwise.operators import cleaning as C
from tripwise.plans import workflows as W

#: A month's model knows only one or a few calendar months, so the month is no feature.
BACKTEST_FEATURES = tuple(f for f in W.LINEAR_FEATURES if f != "pickup_month")


def monthly_backtest(
    trips: DataFrame, features: Sequence[str] = BACKTEST_FEATURES, label: str = "trip_time_in_secs"
) -> DataFrame:
    """Error on each month of a model fitted on all earlier months: month, n_train, n_test, rmse, mae.

    The earliest month has no past and no row. The driver receives one row of
    sums per month.
    """
    rows = W.with_features(C.clean_for_linear(trips), features)
    rows = C.drop_null_rows(rows, [label, "pickup_datetime", *features])
    month = F.substring(F.col("pickup_datetime").cast("string"), 1, 7).alias("month")
    rows = rows.select(month, *design(features, label))
    names = [c for c in rows.columns if c != "month"]

    past, models = np.zeros((len(names), len(names))), []
    for month, products in sorted(product_sums(rows, "month").items()):
        if past[0, 0]:
            models.append((month, int(past[0, 0]), solve(past).tolist()))
        past += products

    fitted = trips.sparkSession.createDataFrame(models, "month string, n_train bigint, weights array<double>")
    predicted = sum((F.col("weights")[i] * F.col(n) for i, n in enumerate(names[:-1])), F.lit(0.0))
    missed = rows.join(F.broadcast(fitted), "month").select("month", "n_train", (F.col(names[-1]) - predicted).alias("miss"))
    return missed.groupBy("month", "n_train").agg(
        F.count("*").alias("n_test"),
        F.sqrt(F.avg(F.col("miss") * F.col("miss"))).alias("rmse"),
        F.avg(F.abs("miss")).alias("mae"),
    )
