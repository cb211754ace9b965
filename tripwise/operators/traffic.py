"""How fast the city moved in the hour before each pickup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.operators import cleaning as C


def recent_traffic(trips: DataFrame, key: str = "id") -> DataFrame:
    """Number and pace (seconds per mile) of the trips that ended in the 60 minutes before each pickup.

    Finished trips are first summed per moment. The hour before a pickup is the
    elapsed part of its own clock hour plus the end of the clock hour before, so
    running sums within single clock hours suffice and the work spreads over all
    hours of the data. Trips without a pickup time, or with none ended before,
    get a count of 0 and no pace.
    """
    ended = (
        C.distance_range(C.duration_narrow(trips))
        .where(F.col("dropoff_datetime") >= F.col("pickup_datetime"))
        .groupBy(F.col("dropoff_datetime").alias("at"))
        .agg(F.count("*").alias("n"), F.sum("trip_time_in_secs").alias("secs"), F.sum("trip_distance").alias("miles"))
    )
    sums, nothing = ["n", "secs", "miles"], [F.lit(0).alias(f"{c}_{part}") for part in ("now", "ago") for c in ("n", "secs", "miles")]
    now = ended.select("at", F.lit(True).alias("is_end"), *[F.col(c).alias(f"{c}_now") for c in sums], *nothing[3:])
    ago = ended.select(
        (F.col("at") + F.expr("INTERVAL 1 HOUR")).alias("at"),
        F.lit(True).alias("is_end"),
        *nothing[:3],
        *[F.col(c).alias(f"{c}_ago") for c in sums],
    )
    pickups = trips.select(F.col("pickup_datetime").alias("at")).where("at is not null").distinct()
    moments = now.unionByName(ago).unionByName(pickups.select("at", F.lit(False).alias("is_end"), *nothing))
    hour = Window.partitionBy(F.to_date("at"), F.hour("at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A pickup comes before the trips that end at its own moment, and after those that ended exactly an hour ago.
    earlier, later = hour.orderBy("at", "is_end"), hour.orderBy(F.desc("at"), F.desc("is_end"))
    totals = {c: F.sum(f"{c}_now").over(earlier) + F.sum(f"{c}_ago").over(later) for c in sums}
    pace = moments.withColumns(totals).where("not is_end").select(
        F.col("at").alias("pickup_datetime"),
        F.col("n").alias("recent_trips"),
        F.when(F.col("n") > 0, F.col("secs") / F.col("miles")).alias("recent_pace"),
    )
    return trips.select(key, "pickup_datetime").join(pace, "pickup_datetime", "left").select(
        key, F.coalesce("recent_trips", F.lit(0)).cast("bigint").alias("recent_trips"), "recent_pace"
    )
