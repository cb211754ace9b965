"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one task numbers.
TASK_ROWS = 250_000


def number_rows(rows: DataFrame, group: str, parts: Column, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0, in column ``name``.

    ``parts`` says into how many parts a group is dealt, so that no task gets a
    whole large group: each part is numbered by itself and begins where the parts
    before it end. ``order`` must make rows distinct enough to be dealt evenly.
    ``rows`` is read twice and should be a stored table.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), parts))
    before = f"coalesce(sum(_n) over (partition by {group} order by _part rows between unbounded preceding and 1 preceding), 0)"
    starts = dealt.groupBy(group, "_part").agg(F.count("*").alias("_n")).select(group, "_part", F.expr(before).alias("_start"))
    within = F.expr(f"row_number() over (partition by {group}, _part order by {', '.join(order)}) - 1")
    numbered = dealt.withColumn("_within", within).join(starts, [group, "_part"])
    return numbered.withColumn(name, F.col("_start") + F.col("_within")).select(*rows.columns, name)
