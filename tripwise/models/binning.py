"""Feature bins from exact quantiles, so that trees don't depend on how rows are partitioned.

Left to itself, Spark looks for split points in a sample that it draws per
partition; the same rows in another layout then give other trees. On binned
features every sample shows the same few values, and so does every layout.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

#: Bins of a feature at most.
BINS = 32
#: A bin with a smaller share of the rows joins its neighbour, as a sample of 10,000 rows might miss it.
RAREST = 1 / 512
#: Coarse cells that a feature's values are counted in first.
CELLS = 256
#: Cells are placed by every so manieth value of each batch of rows in order.
THINNING = 8


def _bucketizer(names: Sequence[str], starts: Sequence[Sequence[float]], suffix: str) -> Bucketizer:
    """Number the bins of each column from 1 by where they begin; smaller values fall into bin 0."""
    finite = [[start for start in column if math.isfinite(start)] or [0.0] for column in starts]
    return Bucketizer(
        splitsArray=[[-math.inf, *column, math.inf] for column in finite],
        inputCols=list(names),
        outputCols=[f"{name}{suffix}" for name in names],
        handleInvalid="keep",
    )


def _cells_to_search(cells: Sequence[Row], total: int, bins: int) -> list[tuple[int, int, int, bool]]:
    """Column, cell, number of smaller rows and whether the whole column is searched, for each cell that may begin a bin.

    A column is searched as a whole if its cells leave open whether it has more than ``bins`` values.
    """
    found = []
    for column, group in groupby(sorted(cells), key=lambda cell: cell["column"]):
        own = list(group)
        whole = sum(1 if cell["lowest"] == cell["highest"] else 2 for cell in own) <= bins
        before = 0
        for cell in own:
            upto = before + cell["rows"]
            if whole or math.ceil(upto * bins / total) > math.ceil(before * bins / total):
                found.append((column, cell["cell"], before, whole))
            before = upto
    return found


def _cell_edges(ordered: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where each cell begins in a column that is in order, and the column's end."""
    return np.concatenate([[0], np.searchsorted(ordered, starts), [len(ordered)]])


def _ordered(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        yield [np.sort(column.to_numpy(zero_copy_only=False)) for column in batch.columns]


def _bin_candidates(rows: DataFrame, names: Sequence[str], total: int, bins: int) -> dict[str, list[tuple[float, int]]]:
    """The values of each column at which another ``bins``-th of the rows begins, with the number of smaller rows.

    All values are returned if there are no more than ``bins``. Rows are counted
    in coarse cells first; only in cells where a bin begins are they told apart by
    value, so that few rows are shuffled and no task orders a whole column. Where
    the cells lie does not change the result. Each batch of rows is put in order by
    column, so that its rows are counted by where a cell or value begins.
    """
    own_names = [f"x{i}" for i in range(len(names))]
    table = rows.select(*[F.col(name).cast("double").alias(own) for name, own in zip(names, own_names)])

    def thinned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _ordered(batches):
            yield pa.RecordBatch.from_arrays([pa.array(column[::THINNING]) for column in columns], names=own_names)

    shares = [i / CELLS for i in range(1, CELLS)]
    found = table.mapInArrow(thinned, table.schema).agg(*[F.percentile_approx(x, shares, 4 * CELLS) for x in own_names])
    starts = [np.unique([start for start in column if math.isfinite(start)]) for column in found.first()]

    def by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = [np.zeros(len(column) + 1, np.int64) for column in starts]
        lowest, highest = [np.full(len(x), math.inf) for x in n], [np.full(len(x), -math.inf) for x in n]
        for columns in _ordered(batches):
            for i, column in enumerate(columns):
                edges = _cell_edges(column, starts[i])
                own = np.flatnonzero(np.diff(edges))
                n[i] += np.diff(edges)
                lowest[i][own] = np.minimum(lowest[i][own], column[edges[own]])
                highest[i][own] = np.maximum(highest[i][own], column[edges[own + 1] - 1])
        for i, count in enumerate(n):
            own = np.flatnonzero(count)
            data = [np.full(len(own), i, np.int32), own.astype(np.int32), count[own], lowest[i][own], highest[i][own]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in data], names=["column", "cell", "n", "low", "high"])

    counted = table.mapInArrow(by_cell, "column int, cell int, n bigint, low double, high double")
    per_cell = counted.groupBy("column", "cell").agg(
        F.sum("n").alias("rows"), F.min("low").alias("lowest"), F.max("high").alias("highest")
    )
    chosen_cells = _cells_to_search(per_cell.collect(), total, bins)
    searched = rows.sparkSession.createDataFrame(chosen_cells, "column int, cell int, before bigint, whole boolean")
    wanted = [np.zeros(len(column) + 1, bool) for column in starts]
    for i, cell, *_ in chosen_cells:
        wanted[i][cell] = True

    def by_value(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _ordered(batches):
            for i, column in enumerate(columns):
                cell = np.repeat(np.arange(len(wanted[i]), dtype=np.int32), np.diff(_cell_edges(column, starts[i])))
                own = wanted[i][cell]
                value, cell = column[own], cell[own]
                first = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])[: len(value)])
                data = [np.full(len(first), i, np.int32), cell[first], value[first], np.diff(first, append=len(value))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in data], names=["column", "cell", "value", "n"])

    values = table.mapInArrow(by_value, "column int, cell int, value double, n bigint")
    counts = values.groupBy("column", "cell", "value").agg(F.sum("n").alias("n")).join(F.broadcast(searched), ["column", "cell"])
    few = counts.where("whole").groupBy("column").agg((F.count("*") <= bins).alias("few"))
    within = Window.partitionBy("column", "cell").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.withColumn("upto", F.col("before") + F.sum("n").over(within)).join(F.broadcast(few), "column", "left")
    below = F.col("upto") - F.col("n")
    begins = F.ceil(F.col("upto") * bins / total) > F.ceil(below * bins / total)
    chosen = placed.where(F.col("few") | begins).select("column", "value", below.alias("below"))
    out: dict[str, list[tuple[float, int]]] = {name: [] for name in names}
    for i, value, smaller in sorted(chosen.collect()):
        out[names[i]].append((value, smaller))
    return out


def quantile_bins(
    rows: DataFrame, names: Sequence[str], suffix: str = "_bin", bins: int = BINS, rarest: float = RAREST
) -> Bucketizer:
    """A pipeline stage that numbers each column's bins, from 1, into ``<name><suffix>``.

    The bins of a column hold about equally many rows; a column with no more than
    ``bins`` values keeps them apart. Later values below all of ``rows`` get 0,
    NaN gets the highest number and null stays null. ``rows`` must hold neither
    and is read four times. An empty table gives one bin per column. The driver
    receives at most ``CELLS`` rows a column.
    """
    total = rows.count()
    if not total:
        return _bucketizer(names, [[]] * len(names), suffix)
    starts = []
    for candidates in _bin_candidates(rows, names, total, bins).values():
        kept = candidates[:1]
        for value, smaller in candidates[1:]:
            if smaller - kept[-1][1] >= rarest * total:
                kept.append((value, smaller))
        if len(kept) > 1 and total - kept[-1][1] < rarest * total:
            kept.pop()
        starts.append([value for value, _ in kept])
    return _bucketizer(names, starts, suffix)
