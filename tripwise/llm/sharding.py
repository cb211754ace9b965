"""Divide a table into shards of near equal bytes by a histogram sort.

Rows have a place on a line of 63-bit keys. The bytes below candidate boundaries
are counted exactly over all partitions, and the candidates are refined around
each wanted boundary until it is met closely enough. Only then do rows move, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.ranks import TASK_ROWS, number_rows
from tripwise.llm.scratch import Scratch

#: Bits of the key that one round of counting resolves, and all bits.
ROUND_BITS, KEY_BITS = 9, 63


def spread_key(content: Column, row: Column) -> Column:
    """A 63-bit key that puts rows of equal content side by side, yet apart from each other."""
    high = F.shiftleft(F.shiftrightunsigned(F.xxhash64(content), 32), 31)
    return high.bitwiseOR(F.xxhash64(row, F.monotonically_increasing_id()).bitwiseAND(F.lit((1 << 31) - 1)))


def find_splitters(rows: DataFrame, shards: int, tolerance: float) -> tuple[list[int], int]:
    """Keys at which the shards after the first begin, and the number of rows.

    ``rows`` has the columns ``key`` and ``size``. Each round counts the bytes in
    512 intervals around every boundary that is still off by more than
    ``tolerance`` times a shard's share; at the last bit no better one exists.
    """
    done: dict[int, int] = {}
    cells = {0: (0, list(range(1, shards)))}  # key prefix: bytes below it, boundaries that fall into it
    total = n = None
    for bits in range(ROUND_BITS, KEY_BITS + 1, ROUND_BITS):
        parent = F.shiftright("key", KEY_BITS - bits + ROUND_BITS)
        near = rows if total is None else rows.where(parent.isin(list(cells)))
        counted = near.groupBy(F.shiftright("key", KEY_BITS - bits).alias("cell")).agg(F.sum("size"), F.count("*")).collect()
        if total is None:
            total, n = sum(r[1] for r in counted), sum(r[2] for r in counted)
        wanted, cells = cells, {}
        for prefix, (below, targets) in wanted.items():
            for cell, size, _ in sorted(r for r in counted if r[0] >> ROUND_BITS == prefix):
                for j in [j for j in targets if below <= total * j / shards < below + size]:
                    low, high = total * j / shards - below, below + size - total * j / shards
                    if min(low, high) <= tolerance * total / shards or bits == KEY_BITS:
                        done[j] = (cell + (high < low)) << (KEY_BITS - bits)
                    else:
                        cells.setdefault(cell, (below, []))[1].append(j)
                below += size
        if not cells:
            break
    return [done[j] for j in sorted(done)], n


def shard_rows(rows: DataFrame, shards: int, tolerance: float = 0.001) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's gapless number in its shard.

    ``rows`` is a stored table with the columns ``key`` (see ``spread_key``) and
    ``size``. Shards hold consecutive key ranges of near equal total size; a
    group of equal content is cut only where a boundary falls into it. An empty
    table gives an empty result, and a table of fewer rows than shards leaves
    some shards empty.
    """
    splitters, n = find_splitters(rows, shards, tolerance)
    shard = sum(((F.col("key") >= F.lit(s)).cast("int") for s in splitters), F.lit(0))
    parts = F.lit(max(n or 0, 1) // shards // TASK_ROWS + 1)
    return number_rows(rows.withColumn("shard", shard), "shard", parts, ["key"], "slot")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Assign every document to a shard, balancing the bytes of its text plus one.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text
    has no bytes. Returns doc_id, size, text_crc32 (of the UTF-8 text), shard and
    slot, one row per input row, repeated ones included.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    narrow = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        spread_key(text, F.col("doc_id")).alias("key"),
    )
    with Scratch(docs.sparkSession, "shards") as scratch:
        placed = shard_rows(scratch.save(narrow, "sizes"), shards)
        return scratch.save(placed.drop("key"), "placed", keep=True)
