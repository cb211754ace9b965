"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector as doubles, dims) of the rows whose vector is complete and finite; a null vec_id is left out."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return (
        embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
        .where("vec_id is not null and size(vector) > 0")
        .where(finite & ~F.exists("vector", F.isnan))
        .withColumn("dims", F.size("vector"))
    )


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Stack a list column whose lists have one length."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy().reshape(len(values), -1)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows, none of them zero, to length 1, however small or large their components are."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
