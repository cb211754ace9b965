"""Least squares from sums of products, so that one pass over the rows serves any number of fits."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.schema import CITY_BOX

#: Coordinates are measured from the city's centre, which keeps their sums of squares exact enough.
_CENTRE = {
    "longitude": (CITY_BOX["lon_min"] + CITY_BOX["lon_max"]) / 2,
    "latitude": (CITY_BOX["lat_min"] + CITY_BOX["lat_max"]) / 2,
}


def design(features: Sequence[str], label: str) -> list[Column]:
    """The columns x0, x1 ... of a fit: the constant one, each feature, and the label at last."""
    columns = [F.lit(1.0), *[F.col(f).cast("double") - _CENTRE.get(f.split("_")[-1], 0.0) for f in features]]
    return [c.alias(f"x{i}") for i, c in enumerate([*columns, F.col(label).cast("double")])]


def product_sums(rows: DataFrame, by: str) -> dict[object, np.ndarray]:
    """For each value of ``by``, the sums of products of every two columns x0, x1 ...; one row each reaches the driver."""
    names = sorted((c for c in rows.columns if c != by), key=lambda name: int(name[1:]))
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = rows.groupBy(by).agg(*[F.sum(F.col(names[i]) * F.col(names[j])).alias(f"p{i}_{j}") for i, j in pairs])
    found = {}
    for key, *products in sums.collect():
        square = np.zeros((len(names), len(names)))
        for (i, j), product in zip(pairs, products):
            square[i, j] = square[j, i] = product
        found[key] = square
    return found


def solve(products: np.ndarray) -> np.ndarray:
    """Weights of the best fit of the last column by the others; the smallest ones if several fit equally well."""
    size = np.sqrt(np.diag(products)[:-1])
    size[size == 0] = 1
    left, right = products[:-1, :-1] / np.outer(size, size), products[:-1, -1] / size
    return np.linalg.lstsq(left, right, rcond=1e-13)[0] / size


def squared_error(products: np.ndarray, weights: np.ndarray) -> float:
    """The sum of squared errors of a fit over the rows that the sums were taken of."""
    miss = np.append(weights, -1.0)
    return max(float(miss @ products @ miss), 0.0)
