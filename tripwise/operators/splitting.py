"""Train/test splits and cross-validation folds.

The keyed split hashes a seed and the row key with MD5, so a row's side and
fold depend only on its key: not on row order, partitioning or other columns,
and repeats of a key land on the same side. It is one projection with no
shuffle and no sort. The random split is Spark's seeded draw and is only
repeatable for the same input layout.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_hash(key: Column | str, seed: int = 42) -> Column:
    """First 8 hex digits of md5('<seed>:<key as decimal text>') as an integer."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_test(key: Column | str, seed: int = 42, test_percent: int = 20) -> Column:
    """True for held-out rows: hash mod 100 >= 100 - test_percent."""
    return (key_hash(key, seed) % 100) >= (100 - test_percent)


def fold_of(key: Column | str, folds: int = 3, seed: int = 42) -> Column:
    """Fold number 0..folds-1 from the same hash.

    The fold is ``hash mod folds``. When ``folds`` shares a factor with 100
    the fold would correlate with the split, so ``floor(hash / 100) mod
    folds`` is used instead.
    """
    h = key_hash(key, seed)
    if gcd(folds, 100) == 1:
        return (h % folds).cast("int")
    return (F.floor(h / 100) % folds).cast("int")


def keyed_split_flag(df: DataFrame, key: str, seed: int = 42, test_percent: int = 20, name: str = "is_test") -> DataFrame:
    """Append the held-out flag computed from the key."""
    return df.withColumn(name, is_test(key, seed, test_percent))



def random_split_flag(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42, name: str = "is_test") -> DataFrame:
    """Append a seeded random held-out flag; the last weight is the held-out share.

    One pass over the data with ``rand(seed)``, the draw ``randomSplit`` uses;
    repeatable for the same input and layout.
    """
    total = float(sum(weights))
    threshold = 1.0 - weights[-1] / total
    return df.withColumn(name, F.rand(seed) >= F.lit(threshold))
