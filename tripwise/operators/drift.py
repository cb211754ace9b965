"""How far the distributions of two tables' columns lie apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distribution_drift(before: DataFrame, after: DataFrame, columns: Sequence[str], ranges: int = 256) -> DataFrame:
    """The Kolmogorov-Smirnov distance of each column between two tables.

    Returns feature, n_before, n_after, n_missing (nulls and NaN of ``after``) and
    drift: the largest difference between the shares of rows up to any value, null
    if either table has no values. Rows are counted per distinct value first; the
    values of a column are then cut into ``ranges`` of about equal size that are
    summed apart, so no task holds a whole column.
    """

    def values(table: DataFrame, is_after: int) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
        return table.select(F.inline(cells)).withColumn("is_after", F.lit(is_after))

    value = F.when(~F.isnan("value"), F.col("value"))
    counts = (
        values(before, 0)
        .unionByName(values(after, 1))
        .groupBy("feature", value.alias("value"))
        .agg(F.count_if(F.col("is_after") == 0).alias("b"), F.count_if(F.col("is_after") == 1).alias("a"))
    )
    present = counts.where("value is not null")
    steps = [i / ranges for i in range(1, ranges)]
    cuts = present.groupBy("feature").agg(F.percentile_approx("value", steps, 10 * ranges).alias("cuts"))
    number = F.size(F.filter("cuts", lambda cut: cut < F.col("value")))
    placed = present.join(F.broadcast(cuts), "feature").select("feature", "value", "a", "b", number.alias("range"))

    in_range = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    before_range = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    starts = placed.groupBy("feature", "range").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    starts = starts.select(
        "feature",
        "range",
        *[F.coalesce(F.sum(c).over(before_range), F.lit(0)).alias(f"{c}_start") for c in "ab"],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in "ab"],
    )
    share = {c: (F.col(f"{c}_start") + F.col(f"{c}_upto")) / F.nullif(F.col(f"{c}_all"), F.lit(0)) for c in "ab"}
    drift = (
        placed.withColumns({f"{c}_upto": F.sum(c).over(in_range) for c in "ab"})
        .join(F.broadcast(starts), ["feature", "range"])
        .groupBy("feature")
        .agg(F.max(F.abs(share["a"] - share["b"])).alias("drift"))
    )
    sizes = counts.groupBy("feature").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("b")).otherwise(0)).alias("n_before"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("a")).otherwise(0)).alias("n_after"),
        F.sum(F.when(F.col("value").isNull(), F.col("a")).otherwise(0)).alias("n_missing"),
    )
    names = before.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_before", "n_after", "n_missing")]
    return names.join(sizes, "feature", "left").join(drift, "feature", "left").select("feature", *filled, "drift")
