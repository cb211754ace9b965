"""Trips of one taxi that overlap in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_clashes(trips: DataFrame, key: str, vehicle: str, begin: Column, end: Column) -> DataFrame:
    """How many other trips of its vehicle each trip overlaps: ``key``, which must be unique, and ``clashes``.

    Two trips clash if each begins before the other ends. Without a vehicle, or an
    end after its beginning, a trip cannot be checked and gets null.

    A trip clashes with all that begin before it ends, less those that have ended
    when it begins. Both are running counts of its vehicle's beginnings and ends. They
    are taken day by day and carried over between days, so that no pair of trips is ever
    built and a taxi with very many trips is spread over its days.
    """
    rows = trips.select(F.col(key), F.col(vehicle).alias("vehicle"), begin.alias("begin"), end.alias("end"))
    fit = F.coalesce(F.col("vehicle").isNotNull() & (F.col("end") > F.col("begin")), F.lit(False))
    begun = F.struct(F.col("begin").alias("at"), F.lit(1).alias("begins"))
    ended = F.struct(F.col("end").alias("at"), F.lit(0).alias("begins"))
    moments = rows.where(fit).select(key, "vehicle", F.inline(F.array(begun, ended))).withColumn("day", F.to_date("at"))

    days = moments.groupBy("vehicle", "day").agg(F.sum("begins").alias("begun"), F.sum(1 - F.col("begins")).alias("ended"))
    earlier = Window.partitionBy("vehicle").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = {f"{c}_before": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("begun", "ended")}
    days = days.select("vehicle", "day", *[c.alias(name) for name, c in before.items()])

    # At one moment ends come first, so a trip that begins as another ends finds it ended.
    today = Window.partitionBy("vehicle", "day").orderBy("at", "begins").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = moments.withColumns({"begun": F.sum("begins").over(today), "ended": F.sum(1 - F.col("begins")).over(today)})
    share = F.when(F.col("begins") == 0, F.col("begun_before") + F.col("begun") - 1).otherwise(-F.col("ended_before") - F.col("ended"))
    shares = counted.join(days, ["vehicle", "day"]).select(key, share.alias("share"))
    unfit = rows.where(~fit).select(key, F.lit(None).cast("bigint").alias("share"))
    return shares.unionByName(unfit).groupBy(key).agg(F.sum("share").alias("clashes"))
