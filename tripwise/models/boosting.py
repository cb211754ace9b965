"""Gradient-boosted regression trees, several ensembles grown in the same passes over binned rows.

The trees are those of Spark's ``GBTRegressor`` under squared error, and become
a ``GBTRegressionModel``. Spark grows one ensemble at a time from rows held as
objects. Here rows lie in blocks of byte-sized bins, and one pass per tree level
serves every ensemble: all folds and depths of a cross-validation share it. Each
task sums its rows by node, feature and bin; the sums are shuffled by node, unless
they are few, and only the best split of each node reaches the driver.
"""

from __future__ import annotations

import json
import math
import operator
import time
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.storage import new_run_folder

#: Rows of a block: its columns fit into a core's cache.
BLOCK_ROWS = 65_536
#: Blocks are read in every pass: kept as they are, they need not be unpacked each time.
KEPT = StorageLevel.MEMORY_AND_DISK_DESER
#: Rows that a task holds at most, once there are more tasks than cores.
TASK_ROWS = 2**23
#: Nodes whose sums are shuffled together.
NODES = 32
#: Sums of so many nodes, of a few KB each, are added up faster than they are shuffled.
FEW_SUMS = 2048
#: Levels with so few nodes that comparing whole columns beats looking up each row's node.
NARROW_LEVELS = 4
#: The cut of a node without a split: no bin lies above it.
NO_CUT = 255

NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


@dataclass(frozen=True)
class Ensemble:
    """What to grow: trees, their depth, and the fold whose rows are left out and predicted instead."""

    trees: int
    depth: int
    left_out: int | None = None
    step: float = 0.1
    min_leaf_rows: int = 1


@dataclass
class Tree:
    """Nodes by level from the left: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    depth: int
    feature: np.ndarray = field(init=False)
    cut: np.ndarray = field(init=False)
    gain: np.ndarray = field(init=False)
    rows: np.ndarray = field(init=False)
    total: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        nodes = 2 ** (self.depth + 1) - 1
        self.feature, self.cut = np.zeros(nodes, np.intp), np.full(nodes, NO_CUT, np.uint8)
        self.gain, self.rows, self.total = np.zeros(nodes), np.zeros(nodes), np.zeros(nodes)

    def leaf_values(self) -> np.ndarray:
        """The prediction at each place of the lowest level; rows of a higher leaf keep to the left below it."""
        values = self.total / np.maximum(self.rows, 1)
        for node in np.flatnonzero(self.cut[: 2**self.depth - 1] == NO_CUT):
            values[2 * node + 1] = values[node]
        return values[2**self.depth - 1 :]


@dataclass(frozen=True)
class Block:
    """Rows of one fold: a bin per feature and row, and what each ensemble has yet to explain of each label."""

    fold: int
    bins: np.ndarray
    rest: np.ndarray


@dataclass
class BinnedRows:
    """Training rows in blocks, and the feature values that the bins stand for."""

    blocks: RDD
    values: list[list[float]]

    def release(self) -> None:
        self.blocks.unpersist()


def distinct_values(rows: DataFrame, vector: str) -> list[list[float]]:
    """The values of each feature in order; they must be few."""
    table = rows.select(vector_to_array(vector).alias("x"))
    width = len((table.first() or {"x": []})["x"])
    if not width:
        return []
    return [sorted(column) for column in table.agg(*[F.collect_set(F.col("x")[i]) for i in range(width)]).first()]


def bin_rows(
    rows: DataFrame, vector: str, label: str, fold: str, task_rows: int, values: list[list[float]] | None = None
) -> BinnedRows:
    """Gather rows into blocks, kept for many passes; features must have few distinct values.

    ``values`` are those of each feature in order, if known; otherwise another pass
    finds them. Blocks are dealt evenly to the cores, with at least ``task_rows`` rows
    each: every task of a pass sends sums of its own, so more tasks would send more.
    """
    table = rows.select(F.col(fold).cast("int"), F.col(label).cast("double"), vector_to_array(vector).alias("x"))
    total = rows.count()
    if not total:
        raise ValueError("no training rows")
    values = values or distinct_values(rows, vector)
    width = len(values)
    if max(map(len, values)) > NO_CUT:
        raise ValueError(f"a feature has more than {NO_CUT} distinct values; bin it first")

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(fold: int) -> pa.RecordBatch:
            bins, labels = zip(*waiting.pop(fold))
            data = [np.concatenate(bins, axis=1).tobytes(), np.concatenate(labels).tobytes()]
            return pa.RecordBatch.from_pydict({"fold": pa.array([fold], pa.int32()), "bins": data[:1], "labels": data[1:]})

        for batch in batches:
            folds, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            x = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            bins = np.stack([np.searchsorted(v, x[:, i]) for i, v in enumerate(values)]).astype(np.uint8)
            for one in np.unique(folds).tolist():
                own = folds == one
                waiting.setdefault(one, []).append((bins[:, own], labels[own]))
                if sum(len(y) for _, y in waiting[one]) >= BLOCK_ROWS:
                    yield block(one)
        for one in list(waiting):
            yield block(one)

    def unpacked(row) -> Block:
        bins = np.frombuffer(row["bins"], np.uint8).reshape(width, -1)
        return Block(row["fold"], bins, np.frombuffer(row["labels"]).reshape(1, -1))

    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(min(math.ceil(total / task_rows), cores), math.ceil(total / TASK_ROWS))
    blocks = table.mapInArrow(packed, "fold int, bins binary, labels binary").repartition(tasks).rdd.map(unpacked)
    return BinnedRows(blocks.persist(KEPT), values)


def places(bins: np.ndarray, tree: Tree, level: int) -> np.ndarray:
    """The node of each row on a level of the tree, counted from the left."""
    at = np.zeros(bins.shape[1], np.uint8)
    for upper in range(min(level, NARROW_LEVELS)):
        right = np.zeros(len(at), bool)
        for place in range(2**upper):
            node = 2**upper - 1 + place
            if tree.cut[node] != NO_CUT:
                right |= (at == place) & (bins[tree.feature[node]] > tree.cut[node])
        at = 2 * at + right
    if level <= NARROW_LEVELS:
        return at.astype(np.intp)
    node = at + np.intp(2**NARROW_LEVELS - 1)
    flat, column, row = bins.reshape(-1), tree.feature * len(at), np.arange(len(at))
    for _ in range(NARROW_LEVELS, level):
        # Every index is valid; "clip" only spares numpy its slower check.
        value = column.take(node, mode="clip")
        value += row
        right = flat.take(value, mode="clip") > tree.cut.take(node, mode="clip")
        node *= 2
        node += 1
        node += right
    node -= 2**level - 1
    return node


def best_splits(sums: np.ndarray, min_leaf_rows: int) -> np.ndarray:
    """Per node: rows, total, and its best split's feature, cut, gain, rows and total on the left.

    ``sums`` holds rows and totals by feature, node and bin. The gain is the drop in
    variance, 0 without a valid split. Splits that differ by rounding only count as
    equal, and the first one wins.
    """
    rows, total = np.cumsum(sums, axis=-1)
    all_rows, all_total = rows[0, :, -1], total[0, :, -1]
    rows, total = (x[..., :-1].swapaxes(0, 1) for x in (rows, total))
    right_rows, right_total = all_rows[:, None, None] - rows, all_total[:, None, None] - total
    left, right = total / np.maximum(rows, 1), right_total / np.maximum(right_rows, 1)
    apart = np.abs(left - right) > 1e-12 * (np.abs(left) + np.abs(right))
    valid = apart & (np.minimum(rows, right_rows) >= max(1, min_leaf_rows))
    share = rows * right_rows / np.maximum(all_rows, 1)[:, None, None] ** 2
    gain = np.where(valid, share * (left - right) ** 2, 0.0).reshape(len(all_rows), -1)
    best = np.argmax(gain >= gain.max(axis=1, keepdims=True) * (1 - 1e-10), axis=1)
    each = np.arange(len(best))
    feature, cut = np.divmod(best, rows.shape[-1])
    chosen = [x.reshape(len(best), -1)[each, best] for x in (gain, rows, total)]
    return np.stack([all_rows, all_total, feature, cut, *chosen], axis=1)


def _split_level(blocks: RDD, ensembles: Sequence[Ensemble], trees: Sequence[Tree], level: int, open_nodes: dict, bins: int) -> dict:
    """The best split of every open node of a level, by ensemble and group of nodes."""

    def sums(part: Iterable[Block]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        found: dict[int, np.ndarray] = {}
        size = 2**level * bins
        for block in part:
            for i in open_nodes:
                if block.fold == ensembles[i].left_out:
                    continue
                start = places(block.bins, trees[i], level) * bins
                if i not in found:
                    found[i] = np.zeros((2, len(block.bins), size))
                for feature, column in enumerate(block.bins):
                    index = start + column
                    found[i][0, feature] += np.bincount(index, minlength=size)
                    found[i][1, feature] += np.bincount(index, block.rest[i], minlength=size)
        for i, total in found.items():
            by_node = total.reshape(2, -1, 2**level, bins)
            for group in range(0, len(open_nodes[i]), NODES):
                yield (i, group), by_node[:, :, open_nodes[i][group : group + NODES]]

    def best(summed: tuple[tuple[int, int], np.ndarray]) -> tuple[tuple[int, int], np.ndarray]:
        return summed[0], best_splits(summed[1], ensembles[summed[0][0]].min_leaf_rows)

    parts, by_task = blocks.getNumPartitions(), blocks.mapPartitions(sums)
    if parts * sum(map(len, open_nodes.values())) <= FEW_SUMS:
        merged: dict[tuple[int, int], np.ndarray] = {}
        for key, part in by_task.collect():
            merged[key] = merged[key] + part if key in merged else part
        return dict(map(best, merged.items()))
    groups = sum(math.ceil(len(nodes) / NODES) for nodes in open_nodes.values())
    return dict(by_task.reduceByKey(operator.add, min(groups, parts, blocks.context.defaultParallelism)).map(best).collect())


def _middle_cuts(rows: BinnedRows, ensembles: Sequence[Ensemble], bins: int) -> list[np.ndarray]:
    """Per ensemble, feature and cut: the last bin up to the middle between the cut's bin and the next that it learns from.

    A bin may occur only in the fold that an ensemble leaves out; it goes to the nearer side.
    """
    seen = rows.blocks.map(lambda b: (b.fold, np.stack([np.bincount(column, minlength=bins) > 0 for column in b.bins])))
    by_fold = seen.reduceByKey(np.logical_or, 1).collect()
    cuts = []
    for ensemble in ensembles:
        own = np.tile(np.arange(bins), (len(rows.values), 1))
        learnt = [found for fold, found in by_fold if fold != ensemble.left_out]
        for feature, present in enumerate(np.any(learnt, axis=0) if learnt else []):
            values, known = rows.values[feature], np.flatnonzero(present)
            for one, following in zip(known, known[1:]):
                own[feature, one] = np.searchsorted(values, (values[one] + values[following]) / 2, side="right") - 1
        cuts.append(own)
    return cuts


def _grow_trees(blocks: RDD, ensembles: Sequence[Ensemble], bins: int, cuts: Sequence[np.ndarray]) -> list[Tree]:
    """The next tree of every ensemble, level by level."""
    trees = [Tree(e.depth) for e in ensembles]
    open_nodes = {i: np.zeros(1, np.intp) for i in range(len(trees))}
    for level in range(max(e.depth for e in ensembles)):
        open_nodes = {i: nodes for i, nodes in open_nodes.items() if len(nodes) and level < ensembles[i].depth}
        if not open_nodes:
            break
        found = _split_level(blocks, ensembles, trees, level, open_nodes, bins)
        if level == 0 and len(found) < len(trees):
            raise ValueError("no training rows")
        below: dict[int, list[np.ndarray]] = {i: [np.zeros(0, np.intp)] for i in open_nodes}
        for (i, group), splits in sorted(found.items(), key=lambda x: x[0]):
            tree, place = trees[i], open_nodes[i][group : group + NODES]
            node = place + 2**level - 1
            tree.rows[node], tree.total[node] = splits[:, 0], splits[:, 1]
            split = splits[:, 4] > 0
            place, node, splits = place[split], node[split], splits[split]
            feature, cut = splits[:, 2].astype(np.intp), splits[:, 3].astype(np.intp)
            tree.feature[node], tree.cut[node], tree.gain[node] = feature, cuts[i][feature, cut], splits[:, 4]
            for side, rows, total in (
                (0, splits[:, 5], splits[:, 6]),
                (1, splits[:, 0] - splits[:, 5], splits[:, 1] - splits[:, 6]),
            ):
                tree.rows[2 * node + 1 + side], tree.total[2 * node + 1 + side] = rows, total
                below[i].append((2 * place + side)[rows >= 2 * ensembles[i].min_leaf_rows])
        open_nodes = {i: np.sort(np.concatenate(nodes)) for i, nodes in below.items()}
    return trees


def _explained(block: Block, trees: Sequence[Tree], steps: Sequence[np.ndarray]) -> Block:
    """The block after another tree of each ensemble has explained its part of the labels, a step per leaf."""
    rest = [
        block.rest[i] - step.take(places(block.bins, tree, tree.depth))
        for i, (tree, step) in enumerate(zip(trees, steps))
    ]
    return Block(block.fold, block.bins, np.stack(rest))


def boost(rows: BinnedRows, ensembles: Sequence[Ensemble]) -> tuple[list[list[Tree]], list[list[float]]]:
    """Grow ensembles of equally many trees side by side.

    Returns each ensemble's trees and, for those that leave out a fold, the RMSE on
    that fold after each tree. Every tree after the first fits twice what is left of
    the labels, the gradient of the squared error, and counts by the step size.
    """
    count, bins = len(ensembles), max(2, *map(len, rows.values))
    blocks = rows.blocks.map(lambda b: Block(b.fold, b.bins, np.broadcast_to(b.rest[0], (count, b.rest.shape[1]))))
    grown: list[list[Tree]] = [[] for _ in ensembles]
    errors: list[list[float]] = [[] for _ in ensembles]
    left_out = [e.left_out for e in ensembles]
    cuts = _middle_cuts(rows, ensembles, bins)

    def squares(block: Block) -> np.ndarray:
        own = [fold == block.fold for fold in left_out]
        return np.array([(block.rest.shape[1], rest @ rest) if mine else (0, 0.0) for mine, rest in zip(own, block.rest)])

    try:
        for number in range(ensembles[0].trees):
            trees = _grow_trees(blocks, ensembles, bins, cuts)
            steps = [tree.leaf_values() * (2 * e.step if number else 1.0) for tree, e in zip(trees, ensembles)]
            before = blocks
            blocks = before.map(lambda b, t=trees, s=steps: _explained(b, t, s)).persist(KEPT)
            for i, (n, total) in enumerate(blocks.map(squares).reduce(operator.add)):
                errors[i].append(math.sqrt(total / n) if n else math.nan)
            if number:
                before.unpersist()
            for i, tree in enumerate(trees):
                if number:
                    tree.total, tree.gain = 2 * tree.total, 4 * tree.gain
                grown[i].append(tree)
    finally:
        blocks.unpersist()
    return grown, errors


def _leaf_squares(rows: BinnedRows, trees: Sequence[Tree], step: float) -> list[np.ndarray]:
    """The sum of squared targets at each place of every tree's lowest level."""

    steps = [tree.leaf_values() * (step if number else 1.0) for number, tree in enumerate(trees)]

    def squares(part: Iterable[Block]) -> Iterator[np.ndarray]:
        found = np.zeros((len(trees), 2 ** trees[0].depth))
        for block in part:
            rest = block.rest[0]
            for number, tree in enumerate(trees):
                at, target = places(block.bins, tree, tree.depth), 2 * rest if number else rest
                found[number] += np.bincount(at, target * target, minlength=found.shape[1])
                rest = rest - steps[number].take(at)
        yield found

    return list(rows.blocks.mapPartitions(squares).treeReduce(operator.add))


def _node_rows(number: int, tree: Tree, squares: np.ndarray, values: Sequence[Sequence[float]]) -> list[tuple]:
    """A tree's nodes from the root down, as Spark saves them; leaves that predict the same are joined."""
    levels = [squares]
    while len(levels[0]) > 1:
        levels.insert(0, levels[0].reshape(-1, 2).sum(axis=1))
    square = np.concatenate(levels)
    nodes: list[tuple] = []

    def add(node: int) -> tuple[int, float | None]:
        """The node's number, and its prediction if it is a leaf."""
        own, n, total = len(nodes), float(tree.rows[node]), float(tree.total[node])
        mean = total / n
        stats = (own, mean, max(0.0, float(square[node]) / n - mean * mean), [n, total, float(square[node])], int(n))
        nodes.append((number, (*stats, -1.0, -1, -1, (-1, [], -1))))
        if node >= 2**tree.depth - 1 or tree.cut[node] == NO_CUT:
            return own, mean
        (left, one), (right, other) = add(2 * node + 1), add(2 * node + 2)
        if one is not None and one == other:
            del nodes[own + 1 :]
            nodes[own] = (number, (own, one, *nodes[own][1][2:]))
            return own, one
        feature, cut = int(tree.feature[node]), int(tree.cut[node])
        threshold = (values[feature][cut] + values[feature][cut + 1]) / 2
        nodes[own] = (number, (*stats, float(tree.gain[node]), left, right, (feature, [threshold], -1)))
        return own, None

    add(0)
    return nodes


def _metadata(name: str, uid: str, params: dict, **more: int) -> str:
    about = {"class": f"org.apache.spark.ml.regression.{name}", "timestamp": int(time.time() * 1000), "uid": uid}
    return json.dumps(about | {"sparkVersion": "4.0.0", "paramMap": params, "defaultParamMap": {}} | more)


def spark_model(spark: SparkSession, estimator: GBTRegressor, trees: Sequence[Tree], rows: BinnedRows) -> GBTRegressionModel:
    """The trees as the model that ``estimator`` would have fitted, read from Spark's format of saved models."""
    path = f"{new_run_folder(spark, 'boosted_trees')}/model"
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    of_tree = {name: value for name, value in params.items() if DecisionTreeRegressor().hasParam(name)}
    squares = _leaf_squares(rows, trees, estimator.getStepSize())
    nodes = [node for i, tree in enumerate(trees) for node in _node_rows(i, tree, squares[i], rows.values)]
    about = [
        (i, _metadata("DecisionTreeRegressionModel", f"{estimator.uid}_{i}", of_tree), estimator.getStepSize() if i else 1.0)
        for i in range(len(trees))
    ]
    whole = _metadata("GBTRegressionModel", estimator.uid, params, numFeatures=len(rows.values), numTrees=len(trees))
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    spark.createDataFrame(about, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    spark.createDataFrame(nodes, NODE_SCHEMA).coalesce(1).write.parquet(f"{path}/data")
    return GBTRegressionModel.load(path)
