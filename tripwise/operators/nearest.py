"""The rows nearest to given points, by a search of boxes that hold about equally many rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: About how many rows a box holds, and one in how many rows is looked at to place the cuts between boxes.
BOX_ROWS, LOOK = 1_024, 16


def _dealt(key: str, n: int) -> Column:
    """A share from 0 to n - 1 for each row."""
    return F.pmod(F.xxhash64(key), F.lit(n))


def _part(value: Column) -> Column:
    """The number of cuts up to a value; 0 where nothing is cut."""
    return F.coalesce(F.array_size(F.filter("cuts", lambda cut: cut <= value)), F.lit(0))


def _in_boxes(df: DataFrame, cuts: Sequence[DataFrame], within: Sequence[str], axes: Sequence[str]) -> DataFrame:
    """Each row with the box that it lies in: one part per axis, within the parts of the axes before."""
    path = [*within]
    for axis, cut in zip(axes, cuts):
        df = df.join(F.broadcast(cut), path, "left").withColumn(f"part_{axis}", _part(F.col(axis))).drop("cuts")
        path.append(f"part_{axis}")
    return df


def _cuts(seen: DataFrame, within: Sequence[str], axes: Sequence[str]) -> list[DataFrame]:
    """Per axis, where the boxes made by the axes before are cut into parts with equally many of the ``seen`` rows.

    Where the cuts lie changes how long a search takes, not what it finds. The driver
    receives a number per box.
    """
    boxes = F.count("*").over(Window.partitionBy(*within)) * LOOK / BOX_ROWS
    seen = seen.withColumn("parts", F.greatest(F.round(F.pow(boxes, F.lit(1 / len(axes)))), F.lit(1)))
    seen = seen.persist(StorageLevel.MEMORY_AND_DISK)
    found: list[DataFrame] = []
    try:
        for i, axis in enumerate(axes):
            path = [*within, *(f"part_{a}" for a in axes[:i])]
            box = Window.partitionBy(*path)
            share = F.col("parts") / F.count("*").over(box)
            nth = F.row_number().over(box.orderBy(axis))
            begins = F.floor((nth - 1) * share) > F.floor((nth - 2) * share)
            placed = _in_boxes(seen, found, within, axes).withColumn("begins", (nth > 1) & begins)
            cut = placed.where("begins").groupBy(*path).agg(F.array_sort(F.collect_set(axis)).alias("cuts"))
            found.append(seen.sparkSession.createDataFrame(cut.collect(), cut.schema))
    finally:
        seen.unpersist()
    return found


def nearest_rows(points: DataFrame, rows: DataFrame, within: Sequence[str], axes: Sequence[str], key: str, k: int) -> DataFrame:
    """For each distinct point, the k rows of its group with the smallest squared distance; ties go to the lower ``key``.

    Both tables have the columns ``within`` (the group) and ``axes`` (whole numbers
    below 2**29 in size, in which distances are measured); points or rows with a null
    among them match nothing. ``key`` is unique in ``rows``. Returns the point's
    ``within`` and ``axes``, ``distance``, and the other columns of ``rows``. A
    point has fewer rows if its group has fewer, and none without a group.

    Each row lies in one box. The rows in a point's own box give a radius that surely
    holds k rows, and all boxes that this radius touches are searched in full. So a
    point meets the rows around it, however many its group has, and rows are shuffled
    once, not once per size of cell.
    """
    place, parts = [*within, *axes], [f"part_{a}" for a in axes]
    known = lambda df: df.dropna(subset=place)
    points = known(points.select(*place)).distinct()
    # Of the rows at one place, no point can have more than the first k.
    same_place = Window.partitionBy(*place).orderBy(key)
    rows = known(rows).withColumn("nth", F.row_number().over(same_place)).where(F.col("nth") <= k).drop("nth")
    seen = rows.where(_dealt(key, LOOK) == 0)
    cuts = _cuts(seen.select(*place), within, axes)
    moved = {a: f"row_{a}" for a in axes}
    boxed = _in_boxes(rows, cuts, within, axes).withColumnsRenamed(moved)
    distance = sum(((F.col(a) - F.col(f"row_{a}")) * (F.col(a) - F.col(f"row_{a}")) for a in axes), F.lit(0))

    # A few rows make many pairs here, so small inputs must not be gathered in few tasks, as Spark would by their size.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def reach(asked: DataFrame, among: DataFrame, by: Sequence[str]) -> DataFrame:
        """A distance within which each point has k rows: the farthest of the nearest rows of k shares."""
        met = asked.join(among.withColumn("share", _dealt(key, k)), [*by]).withColumn("distance", distance)
        nearest = met.groupBy(*dict.fromkeys([*by, *place]), "share").agg(F.min("distance").alias("distance"))
        found = nearest.groupBy(*dict.fromkeys([*by, *place])).agg(F.max("distance").alias("reach"), F.count("*").alias("shares"))
        return found.where(F.col("shares") == k).select(*place, "reach")

    box = [*within, *parts]
    own = reach(_in_boxes(points, cuts, within, axes).repartition(tasks, *box), boxed, box)
    # Cuts leave a box nearly empty where many rows agree on an axis: its points look at some rows of their whole group.
    astray = points.join(own, place, "left").where("reach is null").drop("reach").repartition(tasks, *place)
    wide = reach(astray, seen.withColumnsRenamed(moved), within).withColumnRenamed("reach", "wide_reach")

    # Points still without a radius have a small group, and take all of it.
    search = points.join(own, place, "left").join(wide, place, "left")
    search = search.withColumn("reach", F.coalesce("reach", "wide_reach", F.lit((1 << 63) - 1))).drop("wide_reach")
    radius = F.least(F.floor(F.sqrt("reach")) + 1, F.lit(1 << 30))
    search = search.withColumns({"radius": radius, "missed": F.lit(0).cast("long")})
    path = [*within]
    for axis, part, cut in zip(axes, parts, cuts):
        at = F.col(axis)
        touched = F.sequence(_part(at - F.col("radius")), _part(at + F.col("radius")))
        search = search.join(F.broadcast(cut), path, "left").withColumn(part, F.explode(touched))
        gap = F.greatest(F.lit(0), F.get("cuts", F.col(part) - 1) - at, at - F.get("cuts", F.col(part)))
        search = search.withColumn("missed", F.col("missed") + gap * gap).where("missed <= reach").drop("cuts")
        path.append(part)
    met = search.drop("missed", "radius").repartition(tasks, *box).join(boxed, box)
    met = met.withColumn("distance", distance).where("distance <= reach").drop("reach", *parts, *moved.values())
    best = Window.partitionBy(*place).orderBy("distance", key)
    return met.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k).drop("nth")
