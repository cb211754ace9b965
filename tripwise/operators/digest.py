"""Digests that tell rows apart by their values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of the whole row; null equals null, NaN equals NaN, -0.0 equals 0.0.

    Floating zeros are normalised first so that rows equal as values share a
    digest, as they share a group in a batch ``distinct``. Times keep their
    microseconds.
    """
    fields = []
    for field in df.schema.fields:
        col = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            col = F.when(col == 0, F.lit(0.0).cast(field.dataType)).otherwise(col)
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            col = col.cast("string")
        fields.append(col.alias(field.name))
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))


def row_hashes(df: DataFrame) -> tuple[Column, Column]:
    """Two 64-bit hashes of the whole row, for counting rows that differ.

    They treat null, NaN and -0.0 as :func:`row_digest` does. A hash skips nulls, so
    where they stand is hashed too. Two rows that differ share both hashes about once
    in 2^128 pairs; a trillion rows make less than 2^79 pairs. Hashing takes far less
    time than a digest, which is the one to use where values could be forged.
    """
    values = [F.col(name) for name in df.columns]
    nulls = [value.isNull() for value in values]
    return F.xxhash64(*values, *nulls), F.xxhash64(*nulls, *values)
