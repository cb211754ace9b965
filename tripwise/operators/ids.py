"""Dense row numbers for one batch of rows, without a global sort.

``monotonically_increasing_id`` is unique inside one DataFrame but starts
again for every micro-batch of a stream. To number rows uniquely across
batches, each batch gets its own block of ids: ``(batch << BITS) + i`` with
``i`` dense from 0. The dense index is built like ``zipWithIndex``: count the
rows of each partition (one small row per partition), turn the counts into
offsets, and add each row's place inside its partition. Nothing is sorted
and only the per-partition counts move. The batch is counted once, while it is
cached, and then read from the cache once more for its numbered rows.
"""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits for the row index inside a batch: up to 2^34 (17 billion) rows per batch.
BATCH_ROW_BITS = 34


def with_batch_ids(df: DataFrame, batch: int, name: str = "id", bits: int = BATCH_ROW_BITS) -> tuple[DataFrame, DataFrame]:
    """``df`` with a unique id ``(batch << bits) + dense index`` as first column.

    Returns the numbered frame and the persisted tagged frame backing it;
    unpersist the latter once the numbered rows are written.
    """
    tagged = df.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    counts = dict(tagged.groupBy("_part").count().collect())
    total = sum(counts.values())
    if total >= (1 << bits):
        tagged.unpersist()
        raise ValueError(f"batch of {total} rows exceeds 2^{bits}; use smaller triggers")
    # One number per partition of the batch: a bounded lookup, sent along with the tasks.
    starts = accumulate((counts.get(part, 0) for part in range(max(counts, default=0))), initial=0)
    offsets = F.from_json(F.lit(json.dumps(list(starts))), "array<bigint>")
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    numbered = tagged.withColumn(name, F.lit(batch << bits).cast("long") + F.get(offsets, "_part") + local)
    cols = [c for c in df.columns if c != name]
    return numbered.select(name, *cols), tagged
