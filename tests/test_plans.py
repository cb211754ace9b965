"""Physical plans: filters reach the scan, columns are pruned, no Python UDFs."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from tripwise.functions.time import parse_local_time
from tripwise.jobs import cleaning, csv, features, splits
from tripwise.operators.ids import with_batch_ids
from tripwise.operators.splitting import keyed_split_flag
from tripwise.plans.workflows import with_features
from tripwise.sources.tables import read_table


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job, pushed",
    [
        (cleaning.filter_duration_wide, ["GreaterThan(trip_time_in_secs,60)", "LessThanOrEqual(trip_time_in_secs,7200)"]),
        (cleaning.filter_passenger_range, ["GreaterThan(passenger_count,0)", "LessThanOrEqual(passenger_count,6)"]),
        (cleaning.filter_nonzero_distance, ["Not(EqualTo(trip_distance,0.0))"]),
        (cleaning.filter_bounding_box, ["GreaterThanOrEqual(pickup_latitude,40.4774)", "LessThanOrEqual(dropoff_longitude,-73.7004)"]),
        (cleaning.clean_trips_for_linear, ["LessThan(trip_time_in_secs,3000)", "LessThan(trip_distance,50.0)"]),
    ],
)
def test_filters_are_pushed_to_the_scan(spark, sf001, job, pushed):
    text = plan(job(spark, sf001))
    for p in pushed:
        assert p in text, text


def test_feature_scan_reads_only_needed_columns(spark, sf001):
    text = plan(features.feature_hour(spark, sf001))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "pickup_datetime" in read_schema and "trip_distance" not in read_schema


@pytest.mark.parametrize(
    "job",
    [
        features.trip_feature_table,
        cleaning.parse_trip_times,
        cleaning.cleaning_rule_report,
        cleaning.column_null_counts,
        splits.keyed_train_test_split,
        csv.csv_header_check,
        csv.csv_scan_multi_file,
    ],
)
def test_no_python_udf(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_distinct_combines_before_the_shuffle(spark, sf001):
    text = plan(cleaning.drop_duplicate_rows(spark, sf001))
    assert text.count("HashAggregate") >= 2 and "Exchange" in text


def test_rule_report_shuffles_hashes_instead_of_rows(spark, sf001):
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(\w+)", plan(cleaning.cleaning_rule_report(spark, sf001)))
    assert "xxhash64" in shuffled and "trip_id" not in shuffled


def test_line_table_header_join_is_broadcast(spark, sf001):
    text = plan(csv.csv_scan_multi_file(spark, sf001))
    assert "BroadcastHashJoin" in text


def test_batch_is_counted_once_for_its_ids(spark):
    rows = spark.range(0, 100, 1, 5).where("id % 7 = 0 and id not between 40 and 59").withColumnRenamed("id", "n")
    numbered, backing = with_batch_ids(rows, 3)
    assert len(re.findall(r"\) InMemoryTableScan\n", plan(numbered))) == 1  # the rows, not their counts again
    got = [tuple(r) for r in numbered.collect()]
    assert got == [((3 << 34) + i, r.n) for i, r in enumerate(rows.collect())] and len(got) == 12
    backing.unpersist()
    empty, backing = with_batch_ids(rows.limit(0), 3)
    assert empty.collect() == [] and empty.columns == ["id", "n"]
    backing.unpersist()


def test_keyed_split_ignores_layout(spark, sf001):
    trips = read_table(spark, sf001, "filtered_trips").select("id")
    a = keyed_split_flag(trips, "id")
    b = keyed_split_flag(trips.repartition(7).orderBy(F.rand(3)), "id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = a.count()
    share = a.where("is_test").count() / n
    assert abs(share - 0.2) < 3 * (0.16 / n) ** 0.5 + 0.005


def test_hot_key_is_combined_before_the_shuffle(spark):
    # Made-up requests: one request id holds a third of all rows.
    rows = [(7, i, float(i)) for i in range(3000)] + [(k, k, 1.0) for k in range(8, 6008)]
    df = spark.createDataFrame(rows, "request_id bigint, received_at bigint, x double").repartition(8)
    from tripwise.operators.cleaning import latest_per_key

    latest = latest_per_key(df, "request_id", "received_at")
    text = plan(latest)
    exchange = text.index("Exchange")
    assert "Aggregate" in text[exchange:]  # a partial aggregate feeds the exchange
    got = {r["request_id"]: (r["received_at"], r["x"]) for r in latest.collect()}
    assert len(got) == 6001 and got[7] == (2999, 2999.0)


def test_hot_file_header_check(spark):
    from tripwise.sources import csv_lines

    # Made-up line table: one file holds a third of all lines.
    lines = [("big.csv", 1, "a,b")] + [("big.csv", i, "1,2") for i in range(2, 3001)]
    lines += [(f"f{k}.csv", i, "a,b" if i == 1 else "3,4") for k in range(600) for i in range(1, 11)]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string").repartition(8)
    out = csv_lines.classify_headers(df, [], ("t", ("a", "b")))
    got = {r["file_name"]: (r["header_status"], r["data_lines"]) for r in out.collect()}
    assert got["big.csv"] == ("exact", 2999) and len(got) == 601
    text = plan(out)
    assert text.count("HashAggregate") >= 2


def test_filters_do_not_parse_time_texts_again(spark):
    """A parsed time can be filtered on, and so can what is derived from it, while its text is matched once."""
    texts = spark.createDataFrame([(1, " 2013-01-05 10:00:00"), (2, "2013-02-30 10:00:00"), (3, None)], "id int, at string")
    rows = with_features(parse_local_time(texts, "at"), ["weekend_hour_interaction"], "at")
    kept = rows.where(F.col("at").isNotNull() & F.col("weekend_hour_interaction").isNotNull())
    assert [tuple(r) for r in kept.select("id", "weekend_hour_interaction").collect()] == [(1, 10)]
    assert plan(kept).count("RLIKE") == 1
