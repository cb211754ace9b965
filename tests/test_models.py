"""Properties of the fitted duration models (tree models have no SQL statement)."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tripwise.jobs import models as J
from tripwise.models import stages as S
from tripwise.plans import workflows as W
from tripwise.sources.tables import read_table


@pytest.fixture(scope="module")
def tuned(spark, sf001):
    result = W.fit(read_table(spark, sf001, "filtered_trips"), W.TUNED_GBT)
    yield result
    result.release()


def test_tuned_grid_and_choice(tuned):
    grid = tuned.grid()
    assert [(d, k) for d, k, _ in grid] == [(5, 10), (5, 20), (10, 10), (10, 20)]
    depth, iters, best = tuned.best_point()
    assert best == min(m for _, _, m in grid)
    gbt = tuned.model.stages[-1]
    assert (gbt.getMaxDepth(), gbt.getMaxIter()) == (depth, iters)
    assert len(gbt.trees) == iters


def test_prefix_cross_validation_equals_stock(spark, tuned):
    """Scoring tree-count prefixes gives the same mean RMSE as independent fits."""
    _, encoded = W.encode_training_rows(tuned.prepared, W.TUNED_GBT)
    trees = W.regressor(W.TUNED_GBT)
    cv = S.cross_validator(Pipeline(stages=[trees]), trees, (5, 10), (10, 20), "fold", 3, 42, 4).fit(encoded)
    stock = [float(m) for m in cv.avgMetrics]
    ours = [m for _, _, m in tuned.grid()]
    assert ours == pytest.approx(stock, rel=1e-9)


def test_tuned_summary_laws(tuned):
    s = tuned.summary().first()
    assert s["rmse"] >= s["mae"] >= 0
    assert 0 < s["r2"] <= 1
    assert s["n_train"] > 0 and s["n_test"] > 0


def test_importances(tuned):
    rows = J.importances(tuned)
    assert [r[0] for r in rows][:6] == list(W.TUNED_GBT_FEATURES[:6])
    assert sum(r[1] for r in rows) == pytest.approx(1.0)
    assert all(r[1] >= 0 for r in rows)
    assert sorted(r[2] for r in rows) == list(range(1, 8))
    assert dict((r[0], r[2]) for r in rows)["trip_distance"] == 1


def test_baseline_trees(spark, sf001):
    trees = J.fit_gbt(spark, sf001).orderBy("tree_index").collect()
    assert [t["tree_index"] for t in trees] == list(range(10))
    assert [t["weight"] for t in trees] == [1.0] + [0.1] * 9
    assert all(t["depth"] <= 5 and 1 <= t["leaves"] <= 32 for t in trees)


def test_gbt_beats_mean_on_training_rows(spark, sf001):
    result = W.fit(read_table(spark, sf001, "filtered_trips"), W.BASELINE_GBT)
    try:
        train = result.scored().where(~F.col("is_test"))
        row = train.agg(
            F.avg((F.col("label") - F.col("prediction")) ** 2).alias("mse"),
            F.var_pop("label").alias("var"),
        ).first()
        assert row["mse"] < row["var"]
    finally:
        result.release()


def test_depth_one_tree_predicts_group_means(spark):
    # Made-up rows: a binary feature and a label with two group means.
    rows = [(0.0, 10.0), (0.0, 12.0), (1.0, 30.0), (1.0, 34.0)] * 5
    df = spark.createDataFrame(rows, "x double, label double")
    assembled = S.assembler(["x"]).transform(df)
    model = S.gbt_regression(S.FEATURES, max_iter=1, max_depth=1).fit(assembled)
    preds = {r["x"]: r["prediction"] for r in model.transform(assembled).select("x", "prediction").distinct().collect()}
    assert preds == {0.0: pytest.approx(11.0), 1.0: pytest.approx(32.0)}


def test_linear_coefficients_undo_scaling(spark, sf001):
    """Coefficients in the features' own units reproduce the model's predictions."""
    result = W.fit(read_table(spark, sf001, "filtered_trips"), W.LINEAR)
    try:
        terms = dict(J.linear_coefficients(result))
        held = result.held_out().limit(20).collect()
        for row in held:
            manual = terms["intercept"] + sum(terms[f] * row[f] for f in W.LINEAR_FEATURES)
            assert manual == pytest.approx(row["prediction"], rel=1e-8, abs=1e-6)
    finally:
        result.release()


def test_save_refuses_existing_path_and_reload_is_identical(spark, sf001):
    result = W.fit(read_table(spark, sf001, "filtered_trips"), W.LINEAR)
    try:
        path = os.path.join(tempfile.mkdtemp(prefix="tripwise-model-"), "m")
        S.save_model(result.model, path)
        with pytest.raises(Exception):
            S.save_model(result.model, path)
        reloaded = S.load_model(path)
        test = result.prepared.where(F.col("is_test"))
        a = result.model.transform(test).select("id", F.col("prediction").alias("a"))
        b = reloaded.transform(test).select("id", F.col("prediction").alias("b"))
        assert a.join(b, "id").where(F.col("a") != F.col("b")).count() == 0
    finally:
        result.release()


def test_scoring_nulls_incomplete_requests(spark, odd):
    result = W.fit(read_table(spark, odd, "filtered_trips"), W.LINEAR)
    try:
        from tripwise.plans.scoring import score_requests

        pending = read_table(spark, odd, "pending_trips")
        scored = score_requests(result.model, pending)
        assert scored.count() == pending.count()
        bad = pending.where(
            F.col("pickup_datetime").isNull() | F.col("trip_distance").isNull() | F.isnan("trip_distance")
        ).count()
        nulls = scored.where(F.col("prediction").isNull()).count()
        assert nulls >= bad
        assert scored.where(F.isnan("prediction")).count() == 0
    finally:
        result.release()


def test_scoring_uses_the_saved_model(spark, sf001, tmp_path, monkeypatch):
    J.linear_duration_model(spark, sf001, f"{tmp_path}/model").collect()

    def no_fit(*_, **__):
        raise AssertionError("a saved model was given")

    monkeypatch.setattr(W, "fit", no_fit)
    scored = J.score_pending_trips(spark, sf001, f"{tmp_path}/model", f"{tmp_path}/scored")
    assert scored.count() == spark.read.parquet(f"{sf001}/pending_trips.parquet").count()
