"""Jobs with no fixed output: checked against brute-force versions and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripwise.jobs import cleaning, csv, models, splits
from tripwise.schema import UNUSED_COLUMNS
from tripwise.sources.tables import read_table


def test_random_split_share_and_repeatability(spark, sf01):
    a = splits.train_test_split(spark, sf01)
    b = splits.train_test_split(spark, sf01)
    n = a.count()
    assert a.select("id").distinct().count() == n
    share = a.where("is_test").count() / n
    assert abs(share - 0.2) <= 3 * (0.16 / n) ** 0.5 + 0.005
    assert a.exceptAll(b).count() == 0


def test_add_row_id_keeps_rows_and_ids_are_unique(spark, odd):
    raw = read_table(spark, odd, "trip_records")
    numbered = cleaning.add_row_id(spark, odd)
    assert numbered.where(F.col("id").isNull()).count() == 0
    assert numbered.select("id").distinct().count() == raw.count()
    assert numbered.drop("id").exceptAll(raw).count() == 0


def test_dedupe_then_number_equals_distinct(spark, odd):
    out = cleaning.dedupe_then_number(spark, odd)
    expected = read_table(spark, odd, "trip_records").drop(*UNUSED_COLUMNS).distinct()
    assert out.columns[0] == "id"
    assert out.select("id").distinct().count() == out.count() == expected.count()
    assert out.drop("id").exceptAll(expected).count() == 0


def test_clean_export_ids_and_rows(spark, odd):
    out = csv.clean_export(spark, odd)
    raw = read_table(spark, odd, "trip_records")
    kept = raw.where((F.col("trip_distance") != 0) & (F.col("passenger_count") != 0))
    assert out.count() == kept.count()
    assert out.select("id").distinct().count() == out.count()


def test_holdout_segments_add_up(spark, sf01):
    seg = models.holdout_error_by_segment(spark, sf01).collect()
    total = models.linear_duration_model(spark, sf01).first()
    assert sum(r["n_test"] for r in seg) == total["n_test"]
    assert all(1 <= r["day_of_week"] <= 7 and 0 <= r["pickup_hour"] <= 23 for r in seg)
    sse = sum(r["rmse"] ** 2 * r["n_test"] for r in seg)
    assert (sse / total["n_test"]) ** 0.5 == pytest.approx(total["rmse"], rel=1e-9)


def test_raw_model_laws(spark, sf001):
    row = models.raw_gbt_duration_model(spark, sf001).first()
    assert row["rmse"] >= row["mae"] >= 0 and row["r2"] <= 1 and row["n_test"] > 0


def test_model_comparison_matches_each_model(spark, sf001):
    rows = {r["model"]: r for r in models.model_comparison(spark, sf001).collect()}
    assert set(rows) == {"linear", "tuned_gbt", "raw_gbt", "baseline_gbt"}
    linear = models.linear_duration_model(spark, sf001).first()
    assert rows["linear"]["n_test"] == linear["n_test"]
    assert rows["linear"]["rmse"] == pytest.approx(linear["rmse"], rel=1e-12)
    assert rows["baseline_gbt"]["n_test"] == models.baseline_gbt_duration_model(spark, sf001).first()["n_test"]
    assert all(r["rmse"] >= r["mae"] >= 0 for r in rows.values())


def test_raw_to_tuned_laws(spark, sf001):
    row = models.raw_to_tuned_gbt(spark, sf001).first()
    assert row["n_rows"] > row["n_test"] > 0
    assert row["rmse"] >= row["mae"] >= 0 and 0 < row["r2"] <= 1


def test_select_best_is_grid_minimum(spark, sf001):
    grid = models.cross_validate_grid(spark, sf001).collect()
    best = models.select_best_model(spark, sf001).first()
    assert best["mean_rmse"] == pytest.approx(min(r["mean_rmse"] for r in grid), rel=1e-12)
    assert len(grid) == 4 and all(r["mean_rmse"] > 0 for r in grid)
