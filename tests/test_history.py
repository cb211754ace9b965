"""Jobs over months of trips: retraining, the monthly archive and published runs."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.conftest import tables
from tripwise.jobs import csv, models, publishing
from tripwise.operators import cleaning as C
from tripwise.operators.drift import distribution_drift
from tripwise.operators.splitting import is_test
from tripwise.operators.traffic import recent_traffic
from tripwise.plans import workflows as W
from tripwise.plans.ablation import DURATION_GROUPS, errors_without_groups
from tripwise.schema import RAW_SCHEMA, RAW_COLUMNS
from tripwise.sources import archive as A
from tripwise.sources.tables import read_table


def test_backtest_equals_a_fit_per_month(spark, sf01):
    got = {r.month: r for r in models.monthly_retraining_backtest(spark, sf01).collect()}
    rows = duckdb.sql(f"""
        SELECT strftime(pickup_datetime, '%Y-%m') AS month, trip_time_in_secs AS y, passenger_count, pickup_longitude,
               pickup_latitude, dropoff_longitude, dropoff_latitude, ln(trip_distance + 1) AS far,
               hour(pickup_datetime) AS h, minute(pickup_datetime) AS m, dayofweek(pickup_datetime) AS day
        FROM read_parquet('{sf01}/filtered_trips.parquet')
        WHERE trip_time_in_secs > 30 AND trip_time_in_secs < 3000 AND trip_distance > 0 AND trip_distance < 50
    """).df().dropna()
    days = np.stack([rows.day == d for d in range(1, 7)], axis=1)
    x = np.hstack([np.ones((len(rows), 1)), rows.drop(columns=["month", "y", "day"]).to_numpy(float), days])
    y, months = rows.y.to_numpy(float), sorted(set(rows.month))
    assert sorted(got) == months[1:]
    for month in months[1:]:
        past, now = (rows.month < month).to_numpy(), (rows.month == month).to_numpy()
        miss = y[now] - x[now] @ np.linalg.lstsq(x[past], y[past], rcond=None)[0]
        row = got[month]
        assert (row.n_train, row.n_test) == (past.sum(), now.sum())
        assert row.rmse == pytest.approx(np.sqrt(np.mean(miss**2)), rel=1e-6)
        assert row.mae == pytest.approx(np.mean(np.abs(miss)), rel=1e-6)


def test_archive_takes_files_in_any_order_and_once(spark, sf001, tmp_path):
    trips = read_table(spark, sf001, "trip_records").select(*[F.col(c).cast(RAW_SCHEMA[c].dataType) for c in RAW_COLUMNS])
    trips = trips.withColumn("file_name", F.concat(F.lit("f"), F.col("trip_id") % 5))
    for names in (["f3"], ["f1", "f3"], ["f0", "f2", "f4", "f1"], ["f2"]):
        A.deliver(trips.where(F.col("file_name").isin(names)), f"{tmp_path}/a")
    # A delivery that broke off before it was recorded.
    trips.withColumn("month", F.lit("2013-01")).write.partitionBy("month").parquet(f"{tmp_path}/a/trips/delivery=id-0")
    stored = A.read_archive(spark, f"{tmp_path}/a", RAW_SCHEMA)
    assert stored.drop("month").exceptAll(trips.select("file_name", *RAW_COLUMNS)).count() == 0
    assert stored.count() == trips.count()
    plan = stored.where("month = '2013-02'")._jdf.queryExecution().toString()
    assert "PartitionFilters" in plan and "(month" in plan.split("PartitionFilters")[1]


def test_archive_job_skips_what_it_holds(spark, odd, tmp_path):
    first = csv.monthly_trip_archive(spark, odd, f"{tmp_path}/a").collect()
    assert sorted(csv.monthly_trip_archive(spark, odd, f"{tmp_path}/a").collect()) == sorted(first)
    assert sum(r.trips for r in first) == csv.csv_scan_declared_glob(spark, odd).count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_run(spark, folder, tmp_path):
    folder, output = tables(folder), f"{tmp_path}/run"
    rows = {r.output: r for r in publishing.published_training_run(spark, folder, output).collect()}
    assert list(rows) == list(publishing.OUTPUTS)
    distinct = read_table(spark, folder, "trip_records").distinct().count()
    assert rows["clean_trips"].row_count + rows["quarantine"].row_count == distinct
    assert rows["coefficients"].row_count == 16 and rows["model"].row_count is None
    assert rows["scored_requests"].row_count == read_table(spark, folder, "pending_trips").count()
    assert rows["holdout_predictions"].mean_prediction > 0 and rows["clean_trips"].mean_prediction is None
    with pytest.raises(AnalysisException):
        publishing.published_training_run(spark, folder, output)


def test_drift_of_equal_and_missing_columns(spark):
    a = spark.createDataFrame([(1.0, None), (2.0, None), (float("nan"), None)], "x double, y double")
    got = {r.feature: r for r in distribution_drift(a, a, ["x", "y"]).collect()}
    assert tuple(got["x"]) == ("x", 2, 2, 1, 0.0)
    assert tuple(got["y"]) == ("y", 0, 0, 3, None)


def test_errors_without_each_group_equal_separate_fits(spark, sf01):
    got = {r.left_out: r for r in models.feature_value_report(spark, sf01).collect()}
    names = [f for group in DURATION_GROUPS.values() for f in group]
    trips = read_table(spark, sf01, "filtered_trips")
    rows = C.clean_for_linear(C.clean_for_gbt(trips)).join(recent_traffic(trips).where("recent_pace is not null"), "id")
    rows = W.with_features(rows, names).select("trip_time_in_secs", is_test("id", 42, 20).alias("held_out"), *names).toPandas()
    test, y = rows.held_out.to_numpy(), rows.trip_time_in_secs.to_numpy(float)
    assert set(got) == {"nothing", *DURATION_GROUPS}
    for left_out, row in got.items():
        kept = [n for n in names if n not in DURATION_GROUPS.get(left_out, ())]
        x = np.column_stack([np.ones(len(rows)), rows[kept].to_numpy(float)])
        x[:, 1:] -= x[:, 1:].mean(axis=0)
        miss = y - x @ np.linalg.lstsq(x[~test], y[~test], rcond=None)[0]
        assert (row.n_train, row.n_test) == ((~test).sum(), test.sum())
        assert row.train_rmse == pytest.approx(np.sqrt(np.mean(miss[~test] ** 2)), rel=1e-7)
        assert row.test_rmse == pytest.approx(np.sqrt(np.mean(miss[test] ** 2)), rel=1e-6)
        assert row.train_rmse >= got["nothing"].train_rmse * (1 - 1e-9)


def test_feature_report_without_rows(spark):
    rows = spark.createDataFrame([], "a double, y double, held_out boolean")
    assert {tuple(r) for r in errors_without_groups(rows, {"a": ("a",)}, "y", "held_out").collect()} == {
        ("nothing", 0, 0, None, None),
        ("a", 0, 0, None, None),
    }
