"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers. The index keeps, per block of rows and
attribute, the highest bits as slices: bitmaps with one bit per row. Scores are
added up slice by slice with bitmap logic for all rows at once. The best rows are
then read off from the most significant slice of the sum downward, and only rows
near the boundary, within the bound of what the low bits can change, get exact
scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.scratch import Scratch
from tripwise.llm.vectors import matrix, usable_vectors

#: Rows per index block, queries per query block, and queries whose scores are added up at once.
INDEX_ROWS, QUERY_ROWS, STRIP = 8_192, 2_048, 64
#: Bits kept of an indexed attribute and of a query's weight.
SLICES, WEIGHT_BITS = 6, 5


def _slice_block(table: pa.Table) -> pa.Table:
    """Index one block: its ids and integer vectors, and the bitmaps of each attribute's highest bits."""
    table = table.sort_by("vec_id")
    values = matrix(table["values"])
    offset = values - values.min(axis=0)
    shift = max(int(offset.max()).bit_length() - SLICES, 0)
    codes = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), dtype=np.uint8)
    codes[: len(values)] = offset >> shift
    planes = [np.packbits(codes >> b & 1, axis=0, bitorder="little").T for b in range(SLICES)]
    return pa.table(
        {
            "dims": table["dims"][:1],
            "block": table["block"][:1],
            "ids": [table["vec_id"].to_numpy().tobytes()],
            "rows": [values.tobytes()],
            "low": [values.min(axis=0).tobytes()],
            "shift": pa.array([shift], pa.int32()),
            "slices": [np.ascontiguousarray(planes).tobytes()],
        }
    )


class _Sum:
    """Numbers held as bit planes, one number per row and query, to which shifted bitmaps are added."""

    def __init__(self) -> None:
        self.waiting: list[list[np.ndarray]] = []

    def add(self, weight: int, bits: np.ndarray) -> None:
        """Add 2**weight where a bit is set; three bitmaps of one weight become a sum and a carry."""
        while True:
            while len(self.waiting) <= weight:
                self.waiting.append([])
            held = self.waiting[weight]
            if len(held) < 2:
                held.append(bits)
                return
            a, b = held.pop(), held.pop()
            both = a ^ b
            held.append(both ^ bits)
            weight, bits = weight + 1, (a & b) | (both & bits)

    def planes(self) -> list[np.ndarray]:
        """The sum's bits, lowest first."""
        out, weight = [], 0
        while weight < len(self.waiting):
            held = self.waiting[weight]
            if len(held) == 2:
                a, b = held
                self.waiting[weight] = [a ^ b]
                self.add(weight + 1, a & b)
            out.append(self.waiting[weight][0] if self.waiting[weight] else None)
            weight += 1
        some = next(p for p in out if p is not None)
        return [np.zeros_like(some) if p is None else p for p in out]


def _kth_value(planes: list[np.ndarray], valid: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Each query's k-th highest sum among its valid rows, found from the most significant slice downward."""
    tied = valid
    above = np.zeros(len(tied), dtype=np.int64)
    value = np.zeros(len(tied), dtype=np.int64)
    for weight in range(len(planes) - 1, -1, -1):
        high = tied & planes[weight]
        count = np.bitwise_count(high).sum(axis=1, dtype=np.int64)
        enough = above + count >= k
        value += enough.astype(np.int64) << weight
        above += np.where(enough, 0, count)
        tied = np.where(enough[:, None], high, tied & ~planes[weight])
    return value


def _at_least(planes: list[np.ndarray], valid: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Bitmaps of the valid rows whose sum reaches each query's bound."""
    equal, above = valid.copy(), np.zeros_like(planes[0])
    for weight in range(len(planes) - 1, -1, -1):
        wanted = (least >> weight & 1).astype(bool)[:, None]
        above |= np.where(wanted, 0, equal & planes[weight])
        equal &= np.where(wanted, planes[weight], ~planes[weight])
    return above | equal


def _search_block(ids, values, low, shift, slices, query_ids, queries, k):
    """The k best rows of an index block for each query, never one with the query's own id."""
    n, dims = values.shape
    others = np.zeros((len(queries), slices.shape[2] * 64), dtype=bool)
    others[:, :n] = ids != query_ids[:, None]
    valid = np.packbits(others, axis=1, bitorder="little").view(np.uint64)
    drop = max(int(np.abs(queries).max()).bit_length() - WEIGHT_BITS, 0)
    weights = np.sign(queries) * ((np.abs(queries) + (1 << drop >> 1)) >> drop)
    total = _Sum()
    total.add(0, np.zeros((len(queries), slices.shape[2]), dtype=np.uint64))
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    for j in range(dims):
        flip = np.where(weights[:, j] < 0, full, np.uint64(0))[:, None]  # a negative weight counts the complement
        for t in range(int(np.abs(weights[:, j]).max()).bit_length()):
            used = np.where(np.abs(weights[:, j]) >> t & 1, full, np.uint64(0))[:, None]
            for b in range(SLICES):
                total.add(t + b, (slices[b, j] ^ flip) & used)
    planes = total.planes()
    codes = (values - low) >> shift
    middle = (1 << SLICES) / 2
    rest = values - low - (codes << shift) - ((1 << shift) - 1) / 2
    error = (1 << shift) * np.linalg.norm(queries - (weights << drop), axis=1) * np.linalg.norm(codes - middle, axis=1).max()
    error += np.linalg.norm(queries, axis=1) * np.linalg.norm(rest, axis=1).max()
    slack = np.ceil(2 * error / (1 << (shift + drop))).astype(np.int64) + 1
    least = np.maximum(_kth_value(planes, valid, np.minimum(k, others.sum(axis=1))) - slack, 0)
    near = _at_least(planes, valid, least)
    for i, query in enumerate(queries):
        rows = np.flatnonzero(np.unpackbits(near[i].view(np.uint8), bitorder="little"))
        scores = (values[rows] * query).sum(axis=1)
        best = np.lexsort((ids[rows], -scores))[:k]
        yield ids[rows[best]], scores[best]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                row = {name: batch.column(name)[r].as_py() for name in batch.schema.names}
                dims = row["dims"]
                read = lambda name, kind=np.int64: np.frombuffer(row[name], dtype=kind)
                block = (read("ids"), read("rows").reshape(-1, dims), read("low"), row["shift"])
                slices, queries = read("slices", np.uint64).reshape(SLICES, dims, -1), read("queries").reshape(-1, dims)
                for at in range(0, len(queries), STRIP):
                    ids, keys = (read(name)[at : at + STRIP] for name in ("query_ids", "query_keys"))
                    found = list(_search_block(*block, slices, ids, queries[at : at + STRIP], k))
                    counts = [len(v) for v, _ in found]
                    yield pa.record_batch(
                        {
                            "query_id": np.repeat(ids, counts),
                            "query_key": np.repeat(keys, counts),
                            "vec_id": np.concatenate([v for v, _ in found]),
                            "score": np.concatenate([s for _, s in found]),
                        }
                    )

    return run, "query_id long, query_key long, vec_id long, score long"


def _pack_queries(table: pa.Table) -> pa.Table:
    return pa.table(
        {
            "dims": table["dims"][:1],
            "query_ids": [table["vec_id"].to_numpy().tobytes()],
            "query_keys": [table["key"].to_numpy().tobytes()],
            "queries": [matrix(table["values"]).tobytes()],
        }
    )


def _meetings(index: DataFrame, queries: DataFrame, blocks: int) -> DataFrame:
    """Each block of queries beside each block of the index whose vectors have the same length.

    Spark doesn't foresee how large the copies of the queries are together, and would
    collect them in the driver to broadcast them: the hint has both sides shuffled.
    """
    copies = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return index.join(copies.hint("merge"), ["dims", "block"])


def top_k(embeddings: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each query row, the k other rows with the highest integer inner product.

    ``embeddings`` needs ``vec_id`` (long) and ``embedding``; other columns are
    ignored. Components become floor(scale * x). ``is_query`` picks the queries by
    vec_id. Returns query_id, rank (from 1), vec_id and score; equal scores go to
    the smaller vec_id, and a query has fewer rows if there are fewer others.

    Vectors that are null, empty, or hold a null or non-finite component take no
    part; only vectors of one length are compared. Rows that repeat a vec_id are
    candidates each, but not for a query with that id. Query rows that agree in
    vec_id and components are one query; if only the vec_id agrees, each has its
    own k rows. An empty table gives an empty result. Large blocks of queries meet
    blocks of rows, so that a block of the index is seldom sent again; each meeting
    returns k rows a query.
    """
    with Scratch(embeddings.sparkSession, "top-k") as scratch:
        rows = usable_vectors(embeddings).withColumn("values", F.transform("vector", lambda x: F.floor(x * scale))).drop("vector")
        counts = rows.select(is_query.alias("q")).agg(F.count("*"), F.count_if("q")).first()
        blocks, asked = -(-counts[0] // INDEX_ROWS) or 1, -(-counts[1] // QUERY_ROWS) or 1
        dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
        index = rows.withColumn("block", dealt(blocks)).groupBy("dims", "block")
        index = index.applyInArrow(
            _slice_block, "dims int, block int, ids binary, rows binary, low binary, shift int, slices binary"
        )
        queries = rows.where(is_query).distinct().withColumns({"part": dealt(asked), "key": F.xxhash64("values")})
        queries = queries.groupBy("dims", "part").applyInArrow(
            _pack_queries, "dims int, query_ids binary, query_keys binary, queries binary"
        )
        found = _meetings(index, queries, blocks).mapInArrow(*_search(k))
        order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        return scratch.save(best.select("query_id", "rank", "vec_id", "score"), "best", keep=True)
