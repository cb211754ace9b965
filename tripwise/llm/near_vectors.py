"""Near-duplicate vectors: tiled cosine comparison along principal axes.

Unit vectors are turned onto their principal axes, so that the first few
coordinates hold most of a product. Tiles compare those first; what the rest can
add is at most the product of the remaining lengths. Pairs that cannot reach the
threshold stop there, the others go on to more coordinates and at last to the
exact cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.components import components_of_copies
from tripwise.llm.scratch import Scratch
from tripwise.llm.vectors import matrix, unit_rows, usable_vectors

#: Vectors per tile, and rows of a tile that are compared at once.
TILE, STRIP = 8_192, 512
#: Groups of tasks whose matrices are added first.
PARTS = 64
#: Leading coordinates after which pairs are given up, as shares of all.
STEPS = (1 / 4, 1 / 2)


def _add_rows(table: pa.Table) -> pa.Table:
    """Add up one row of several matrices."""
    total = np.sum([np.frombuffer(row, dtype=np.float64) for row in table["products"].to_pylist()], axis=0)
    return pa.table({"dims": table["dims"][:1], "axis": table["axis"][:1], "part": table["part"][:1], "products": [total.tobytes()]})


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The axes of largest variation first, for each vector length; summed over all rows.

    Each task sends one matrix, row by row. The rows are added in two steps, so that no task
    gets those of all others at once.
    """
    schema = "dims int, axis int, part int, products binary"

    def moments(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for d in np.unique(dims):
                unit = unit_rows(matrix(batch.filter(pa.array(dims == d)).column("vector")))
                sums[int(d)] = sums.get(int(d), 0) + unit.T @ unit
        part = TaskContext.get().partitionId() % PARTS
        for d, total in sums.items():
            numbers = {"dims": np.full(d, d, dtype=np.int32), "axis": np.arange(d, dtype=np.int32), "part": np.full(d, part, dtype=np.int32)}
            yield pa.record_batch(numbers | {"products": pa.array([row.tobytes() for row in total])})

    sums = vectors.mapInArrow(moments, schema)
    for keys in (("dims", "axis", "part"), ("dims", "axis")):
        sums = sums.groupBy(*keys).applyInArrow(_add_rows, schema)
    squares: dict[int, list[np.ndarray]] = {}
    for d, products in sums.orderBy("dims", "axis").select("dims", "products").collect():
        squares.setdefault(d, []).append(np.frombuffer(products, dtype=np.float64))
    return {d: np.linalg.eigh(np.array(rows))[1][:, ::-1] for d, rows in squares.items()}


def _forest(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all that the given ones connect, with at most one per node and round."""
    label, left, right = np.arange(n), [], []
    while True:
        a, b = label[i], label[j]
        differ = a != b
        i, j, a, b = i[differ], j[differ], a[differ], b[differ]
        if not len(i):
            return np.concatenate(left or [i]), np.concatenate(right or [j])
        high, low = np.maximum(a, b), np.minimum(a, b)
        _, pick = np.unique(high, return_index=True)  # each higher class joins one lower one
        left.append(i[pick])
        right.append(j[pick])
        label_of = np.arange(n)
        label_of[high[pick]] = low[pick]
        while (label_of[label_of] != label_of).any():
            label_of = label_of[label_of]
        label = label_of[label]


def _compare(threshold: float, axes: dict[int, np.ndarray]):
    """Compare two tiles, or one with itself: links per vector, and a spanning forest of the links.

    Of two tiles, one may have no vectors of the group's length; then there is nothing to compare.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tile", "ascending"), ("vec_id", "ascending")])
        ids, copies, tile = (table[c].to_numpy() for c in ("vec_id", "copies", "tile"))
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        same, split = low == high, int(np.searchsorted(tile, low, "right"))
        if not same and split in (0, len(ids)):
            return pa.table({"a": ids[:0], "b": ids[:0], "links": ids[:0]})
        unit = unit_rows(matrix(table["vector"]))
        turned = unit @ axes[unit.shape[1]]
        first, second = np.arange(split), np.arange(0 if same else split, len(ids))
        leads = sorted({max(1, int(unit.shape[1] * s)) for s in STEPS})
        # the length of what is left stands in as one more coordinate, so one product gives the bound
        bounded = [np.column_stack((turned[:, :m], np.linalg.norm(turned[:, m:], axis=1))) for m in leads]
        narrow = bounded[0].astype(np.float32)
        links, left, right = np.zeros(len(ids), dtype=np.int64), [], []
        for at in range(0, len(first), STRIP):
            rows = first[at : at + STRIP]
            others = second[second > rows[0]] if same else second
            if not len(others):
                continue
            i, j = np.nonzero(narrow[rows] @ narrow[others].T >= threshold - 1e-5)
            i, j = rows[i], others[j]
            if same:
                i, j = i[i < j], j[i < j]
            for part in range(0, len(i), 1 << 18):
                a, b = i[part : part + (1 << 18)], j[part : part + (1 << 18)]
                for more in bounded[1:]:
                    able = np.einsum("ij,ij->i", more[a], more[b]) >= threshold - 1e-9
                    a, b = a[able], b[able]
                linked = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
                a, b = a[linked], b[linked]
                links += np.bincount(a, weights=copies[b], minlength=len(ids)).astype(np.int64)
                links += np.bincount(b, weights=copies[a], minlength=len(ids)).astype(np.int64)
                a, b = _forest(a, b, len(ids))
                left.append(a)
                right.append(b)
        a, b = _forest(*(np.concatenate(x or [first[:0]]) for x in (left, right)), len(ids))
        some = np.flatnonzero(links)
        return pa.table(
            {
                "a": np.concatenate((ids[a], ids[some])),
                "b": pa.array(np.concatenate((ids[b], ids[some]))),
                "links": np.concatenate((np.zeros(len(a), dtype=np.int64), links[some])),
            }
        )

    return run, "a long, b long, links long"


def near_vectors(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link all vectors whose cosine is at least ``threshold`` (above 0) and group them.

    ``embeddings`` needs ``vec_id`` (long) and ``embedding``; other columns are
    ignored. Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable) and kept (vec_id =
    component_id). Vectors that are null, empty or zero, or hold a null or
    non-finite component, link with nothing, and neither do vectors of different
    lengths; a null vec_id is kept with no links. Rows that repeat a vec_id are
    counted as vectors of their own and share one component. An empty table gives
    an empty result.

    Equal vectors are compared once. Each two tiles meet in one task, which
    returns counts and a spanning forest of its links, never all pairs.
    """
    with Scratch(embeddings.sparkSession, "near-vectors") as scratch:
        usable = scratch.save(usable_vectors(embeddings).where(F.exists("vector", lambda x: x != 0)), "usable")
        distinct = usable.groupBy("vector", "dims").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        distinct = scratch.save(distinct, "distinct")
        copies = usable.join(distinct, ["vector", "dims"]).select("vec_id", "first", "copies")
        copies = scratch.save(copies, "copies")
        tiles = -(-distinct.count() // TILE) or 1
        both = (
            distinct.withColumnRenamed("first", "vec_id")
            .withColumn("tile", F.pmod(F.xxhash64("vector"), F.lit(tiles)).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
            .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
        )
        found = both.groupBy("dims", "low", "high").applyInArrow(*_compare(threshold, principal_axes(usable)))
        found = scratch.save(found, "found")
        links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
        members = copies.select(F.col("vec_id").alias("item"), "first")
        components = components_of_copies(members, found.where("links = 0"), scratch, "linked").withColumnRenamed("item", "vec_id")
        counted = copies.join(links, "first", "left").groupBy("vec_id").agg(
            F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        )
        result = (
            embeddings.select(F.col("vec_id").cast("long").alias("vec_id"))
            .join(counted, "vec_id", "left")
            .join(components, "vec_id", "left")
            .select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"),
                F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"),
            )
        )
        return scratch.save(result, "result", keep=True)
