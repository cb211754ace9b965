"""Train/test split and fold jobs over filtered trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.operators.splitting import fold_of, is_test, random_split_flag
from tripwise.sources.tables import FILTERED_TRIPS, read_table


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded random 80/20 split of filtered trips: id and is_test.

    Repeatable for the same input layout; use the keyed split where the
    result must not depend on the layout.
    """
    df = read_table(spark, folder, FILTERED_TRIPS).select("id")
    return random_split_flag(df, (0.8, 0.2), 42, "is_test")


def keyed_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """80/20 split by an MD5 hash of seed and id: id and is_test."""
    df = read_table(spark, folder, FILTERED_TRIPS).select("id")
    return df.select("id", is_test("id", 42, 20).alias("is_test"))


def fold_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Three cross-validation folds for the training rows of the keyed split."""
    df = read_table(spark, folder, FILTERED_TRIPS).select("id")
    return df.where(~is_test("id", 42, 20)).select("id", fold_of("id", 3, 42).alias("fold"))
