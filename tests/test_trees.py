"""Feature bins, and boosted trees that depend on rows alone, not on how they are partitioned."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.compare import duckdb_rows
from tests.conftest import tables
from tripwise.jobs import models as J
from tripwise.models import binning, boosting
from tripwise.models import stages as S
from tripwise.models.binning import quantile_bins
from tripwise.plans import workflows as W
from tripwise.sources.tables import read_table


def expected_starts(values: np.ndarray, bins: int, rarest: float) -> list[float]:
    """The bins of a column, found by sorting all of it."""
    ordered, n = np.sort(values), len(values)
    if len(np.unique(values)) <= bins:
        wanted = np.unique(values)
    else:
        wanted = np.unique([ordered[k * n // bins] for k in range(bins)])
    starts = [wanted[0]]
    for start in wanted[1:]:
        if np.searchsorted(ordered, start) - np.searchsorted(ordered, starts[-1]) >= rarest * n:
            starts.append(start)
    if len(starts) > 1 and n - np.searchsorted(ordered, starts[-1]) < rarest * n:
        starts.pop()
    return [float(s) for s in starts]


@pytest.mark.parametrize("partitions", [1, 7])
def test_bins_are_exact_quantiles(spark, partitions):
    draw = np.random.default_rng(5)
    columns = {
        "smooth": draw.normal(size=3000),
        "rounded": np.round(draw.gamma(2.0, 2.0, size=3000), 1),
        "hot": np.where(draw.random(3000) < 0.4, 1.5, draw.normal(size=3000)),
        "flags": draw.integers(0, 2, size=3000).astype(float),
        "rare": np.where(np.arange(3000) < 3, 208.0, draw.integers(1, 7, size=3000).astype(float)),
        "constant": np.full(3000, -4.0),
    }
    rows = [tuple(float(x) for x in row) for row in zip(*columns.values())]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(partitions)
    stage = quantile_bins(df, list(columns), bins=16)
    for name, splits in zip(columns, stage.getSplitsArray()):
        assert list(splits)[1:-1] == expected_starts(columns[name], 16, 1 / 512), name


def test_bins_of_odd_values(spark):
    nothing = spark.createDataFrame([], "x double")
    values = spark.createDataFrame([(0, -5.0), (1, 1.0), (2, math.nan), (3, None)], "row int, x double")
    numbered = quantile_bins(nothing, ["x"]).transform(values).orderBy("row").collect()
    assert [r["x_bin"] for r in numbered] == [0.0, 1.0, 2.0, None]
    infinite = spark.createDataFrame([(math.inf,), (-math.inf,), (1.0,), (2.0,)], "x double")
    assert quantile_bins(infinite, ["x"]).getSplitsArray() == [[-math.inf, 1.0, 2.0, math.inf]]


@pytest.mark.parametrize("workflow", [W.BASELINE_GBT, W.TUNED_GBT], ids=lambda w: w.name)
def test_trees_do_not_depend_on_the_layout(spark, sf001, workflow, monkeypatch):
    trips = read_table(spark, sf001, "filtered_trips")
    found = []
    for layout, task_rows in ((trips.coalesce(1), 20_000), (trips.orderBy(F.rand(3)).repartition(7), 100)):
        monkeypatch.setattr(W, "TASK_ROWS", task_rows)
        result = W.fit(layout, workflow)
        found.append((result.prepared.rdd.getNumPartitions(), result.summary().first()["rmse"], J.importances(result)))
        result.release()
    (few, error, ranks), (many, other_error, other_ranks) = found
    assert few < many
    assert abs(error - other_error) < 1e-9
    for one, other in zip(ranks, other_ranks):
        assert one[::2] == other[::2] and one[1] == pytest.approx(other[1], abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_model_keeps_the_numbered_rows_it_learnt_from(spark, tmp_path, folder):
    path = tables(folder)
    summary = J.raw_gbt_duration_model(spark, path, f"{tmp_path}/run").first()
    _, [expected] = duckdb_rows(J.RAW_MODEL_COUNTS_SQL, path)
    assert (summary["n_train"], summary["n_test"]) == expected
    rows = spark.read.parquet(f"{tmp_path}/run/rows")
    assert rows.columns[:2] == ["id", "trip_id"]
    assert rows.count() == rows.select("id").distinct().count() == sum(expected)
    assert rows.drop("id").distinct().count() == sum(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_to_tuned_model_counts(spark, tmp_path, folder):
    path = tables(folder)
    summary = J.raw_to_tuned_gbt(spark, path, f"{tmp_path}/run").first()
    _, [(expected,)] = duckdb_rows(J.EXPORTED_MODEL_COUNT_SQL, path)
    assert summary["n_rows"] == expected
    assert 0 < summary["n_test"] < expected / 2 if expected > 50 else summary["n_test"] <= expected


def test_few_rows_are_counted_by_value_to_find_bins(spark, monkeypatch):
    """Rows are told apart by value only in the coarse cells in which a bin begins."""
    searched = []
    find = binning._cells_to_search

    def watched(cells, total, bins):
        found = find(cells, total, bins)
        rows = {(cell["column"], cell["cell"]): cell["rows"] for cell in cells}
        searched.append(sum(rows[column, cell] for column, cell, *_ in found) / total)
        return found

    monkeypatch.setattr(binning, "_cells_to_search", watched)
    values = spark.range(20_000).select((F.col("id") * 7919 % 20_011).cast("double").alias("x"))
    [splits] = quantile_bins(values, ["x"], bins=16).getSplitsArray()
    assert list(splits)[1:-1] == expected_starts(np.array([r["x"] for r in values.collect()]), 16, 1 / 512)
    assert searched[0] < 0.1


def test_ensembles_share_passes_and_equal_those_grown_alone(spark, monkeypatch):
    """One pass per tree level serves every ensemble, and each gets the trees that Spark grows for it alone."""
    draw = np.random.default_rng(8)
    x = draw.integers(1, 20, size=(4000, 3)).astype(float)
    y = 50 * np.sin(x[:, 0]) + x[:, 1] * x[:, 2] + draw.normal(size=4000)
    data = [(float(label), i % 3, values) for i, (label, values) in enumerate(zip(y, x.tolist()))]
    rows = spark.createDataFrame(data, "label double, fold int, x array<double>").repartition(3)
    rows = rows.select("label", "fold", array_to_vector("x").alias(S.FEATURES)).persist()
    levels = []
    split = boosting._split_level
    monkeypatch.setattr(boosting, "_split_level", lambda *args: levels.append(args[3]) or split(*args))

    binned = boosting.bin_rows(rows, S.FEATURES, "label", "fold", 1000)
    ensembles = [boosting.Ensemble(3, depth, fold, min_leaf_rows=20) for depth in (2, 6) for fold in range(3)]
    _, errors = boosting.boost(binned, ensembles)
    assert levels == [*range(6)] * 3
    for wanted, found in zip(ensembles, errors):
        stock = S.gbt_regression(max_iter=3, max_depth=wanted.depth, min_leaf_rows=20)
        alone = stock.fit(rows.where(F.col("fold") != wanted.left_out))
        assert found[-1] == pytest.approx(
            S.rmse_evaluator().evaluate(alone.transform(rows.where(F.col("fold") == wanted.left_out))), rel=1e-9
        )

    stock = S.gbt_regression(max_iter=3, max_depth=6, min_leaf_rows=20)
    [trees], _ = boosting.boost(binned, [boosting.Ensemble(3, 6, min_leaf_rows=20)])
    ours, alone = boosting.spark_model(spark, stock, trees, binned), stock.fit(rows)
    assert [t.numNodes for t in ours.trees] == [t.numNodes for t in alone.trees]
    assert ours.treeWeights == alone.treeWeights
    assert ours.featureImportances.toArray() == pytest.approx(alone.featureImportances.toArray(), rel=1e-9)
    both = ours.transform(rows).select(F.col("prediction").alias("ours"), S.FEATURES)
    assert alone.transform(both).where(F.abs(F.col("ours") - F.col("prediction")) > 1e-9).isEmpty()
    binned.release()
    rows.unpersist()


def test_blocks_are_dealt_to_the_cores(spark):
    """However many partitions the rows come in, a pass sends no more sums than there are cores."""
    rows = spark.range(4000, numPartitions=50).select(
        F.col("id").cast("double").alias("label"),
        (F.col("id") % 3).alias("fold"),
        array_to_vector(F.array((F.col("id") % 5).cast("double"), F.lit(2.0))).alias(S.FEATURES),
    )
    binned = boosting.bin_rows(rows, S.FEATURES, "label", "fold", 10)
    assert binned.blocks.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert binned.values == [[0.0, 1.0, 2.0, 3.0, 4.0], [2.0]]
    assert binned.blocks.map(lambda block: block.rest.sum()).sum() == sum(range(4000))
    binned.release()
