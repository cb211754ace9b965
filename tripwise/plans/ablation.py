"""What each group of features is worth: the model's error without it."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from tripwise.models.least_squares import design, product_sums, solve, squared_error

#: Features of the duration model by what they tell, recent traffic among them.
DURATION_GROUPS = {
    "passengers": ("passenger_count",),
    "places": ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"),
    "distance": ("log_trip_distance",),
    "month": ("pickup_month",),
    "clock": ("pickup_hour", "pickup_minute"),
    "weekday": ("Day_Monday", "Day_Tuesday", "Day_Wednesday", "Day_Thursday", "Day_Friday", "Day_Saturday"),
    "traffic": ("recent_pace",),
}


def errors_without_groups(rows: DataFrame, groups: Mapping[str, Sequence[str]], label: str, is_test: str) -> DataFrame:
    """Refit least squares without each group: left_out, n_train, n_test, train_rmse and test_rmse.

    ``rows`` must be complete; ``is_test`` tells held-out rows apart. The first row
    leaves out 'nothing'. Errors over no rows are null. The rows are read once,
    however many groups there are, and two rows of sums reach the driver.
    """
    features = [f for group in groups.values() for f in group]
    sums = product_sums(rows.select(is_test, *design(features, label)), is_test)
    nothing = np.zeros((len(features) + 2,) * 2)
    train, test = sums.get(False, nothing), sums.get(True, nothing)
    counts = [int(part[0, 0]) for part in (train, test)]
    report = []
    for name, left_out in {"nothing": (), **groups}.items():
        kept = [0, *(i for i, f in enumerate(features, 1) if f not in left_out), len(features) + 1]
        parts = [part[np.ix_(kept, kept)] for part in (train, test)]
        weights = solve(parts[0])
        errors = [math.sqrt(squared_error(part, weights) / n) if n else None for part, n in zip(parts, counts)]
        report.append((name, *counts, *errors))
    return rows.sparkSession.createDataFrame(
        report, "left_out string, n_train bigint, n_test bigint, train_rmse double, test_rmse double"
    )
