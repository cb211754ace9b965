"""Edge cases of the cleaning rules, features, de-duplication and metrics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tripwise.functions import features as FX
from tripwise.functions.time import local_time
from tripwise.models import metrics as M
from tripwise.models import stages as S
from tripwise.operators import cleaning as C
from tripwise.operators import profiling as P
from tripwise.schema import RAW_SCHEMA

NAN = float("nan")


def values(df, col):
    out = [r[col] for r in df.collect()]
    return sorted(out, key=lambda v: (v is None, isinstance(v, float) and math.isnan(v), v if v is not None else 0))


def test_drop_null_rows_drops_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-1.0,), (NAN,), (None,)], "d double")
    assert values(C.drop_null_rows(df), "d") == [-1.0, 0.0, 1.0]


def test_nonzero_distance_keeps_nan_and_negatives(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-0.0,), (-1.0,), (NAN,), (None,)], "trip_distance double")
    kept = C.filter_nonzero_distance(df).collect()
    assert len(kept) == 3
    assert {r[0] for r in kept if not math.isnan(r[0])} == {1.0, -1.0}


@pytest.mark.parametrize(
    "rule, given, kept",
    [
        (C.duration_wide, [60, 61, 7200, 7201, None], [61, 7200]),
        (C.duration_narrow, [30, 31, 2500, 2999, 3000], [31, 2500, 2999]),
    ],
)
def test_duration_bounds(spark, rule, given, kept):
    df = spark.createDataFrame([(v,) for v in given], "trip_time_in_secs bigint")
    assert values(rule(df), "trip_time_in_secs") == kept


def test_passenger_rules(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 0, 1, 6, 7, None]], "passenger_count int")
    assert values(C.filter_nonzero_passengers(df), "passenger_count") == [-1, 1, 6, 7]
    assert values(C.passenger_range(df), "passenger_count") == [1, 6]


def test_distance_range_excludes_bounds_and_nan(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 0.01, 49.99, 50.0, NAN, None]], "trip_distance double")
    assert values(C.distance_range(df), "trip_distance") == [0.01, 49.99]


def test_bounding_box_edges(spark):
    inside = (-74.0, 40.7)
    rows = [
        (-74.2591, 40.4774, -73.7004, 40.9176),  # every edge, kept
        (-74.2592, 40.7, -74.0, 40.7),  # pickup 0.0001 west of the box
        (-74.0, 40.9177, -74.0, 40.7),  # pickup just north
        (*inside, -73.7003, 40.7),  # dropoff just east
        (*inside, -74.0, 40.4773),  # dropoff just south
        (*inside, None, None),  # missing dropoff
        (*inside, NAN, 40.7),  # NaN longitude
    ]
    df = spark.createDataFrame(
        rows, "pickup_longitude double, pickup_latitude double, dropoff_longitude double, dropoff_latitude double"
    )
    kept = C.filter_bounding_box(df).collect()
    assert [tuple(r) for r in kept] == [rows[0]]


def test_dedupe_before_numbering(spark):
    # Two "files" holding the same two rows.
    rows = [(1, "a", NAN), (2, None, 1.5)]
    df = spark.createDataFrame(rows + rows, "k bigint, t string, x double")
    deduped = C.dedupe_then_number(df)
    assert deduped.count() == 2
    assert deduped.columns[0] == "id"
    assert deduped.select("id").distinct().count() == 2
    # Numbering first makes every row distinct.
    assert C.drop_duplicate_rows(C.add_row_id(df)).count() == 4


def test_distinct_keeps_case_and_space_variants(spark):
    df = spark.createDataFrame([("VTS",), ("VTS ",), ("vts",), ("VTS",), (None,), (None,)], "v string")
    assert C.drop_duplicate_rows(df).count() == 4


def test_weekday_features(spark):
    df = spark.createDataFrame(
        [("2013-01-05 10:00:00",), ("2013-01-06 00:30:00",), ("2013-01-07 23:00:00",), (None,)], "s string"
    ).select(local_time("s").alias("ts"))
    out = df.select(
        FX.day_of_week("ts").alias("d"),
        FX.is_weekend("ts").alias("w"),
        FX.weekend_hour("ts").alias("wh"),
        *[c.alias(n) for n, c in FX.weekday_indicators("ts").items()],
    ).collect()
    assert [r["d"] for r in out] == [7, 1, 2, None]
    assert [r["w"] for r in out] == [1, 1, 0, 0]
    assert [r["wh"] for r in out] == [10, 0, 0, None]
    assert [sum(r[n] for n in FX.WEEKDAY_NAMES) for r in out] == [1, 1, 1, 0]
    assert out[0]["Day_Saturday"] == 1 and out[1]["Day_Sunday"] == 1 and out[2]["Day_Monday"] == 1


def test_log_distance(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-1.0,), (-2.0,), (NAN,), (None,)], "d double")
    got = [r[0] for r in df.select(FX.log_distance("d")).collect()]
    assert got[0] == pytest.approx(math.log(2))
    assert got[1] == 0.0
    assert got[2] is None and got[3] is None and got[5] is None
    assert math.isnan(got[4])


def test_time_parsing_ignores_session_zone(spark):
    texts = [
        "2013-03-10 02:30:00",  # does not exist in New York: the clock jumps
        " 2013-01-05T10:11:12 ",
        "2013-02-30 10:00:00",
        "03/05/2013 10:11",
        "N/A",
        "",
        "junk",
        None,
    ]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(t,) for t in texts], "s string")
        out = df.select(local_time("s").alias("t"), FX.pickup_hour(local_time("s")).alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert out[0]["h"] == 2 and out[0]["t"].minute == 30
    assert out[1]["t"].hour == 10 and out[1]["t"].second == 12
    assert all(r["t"] is None for r in out[2:])


def test_assembler_rejects_missing_values(spark):
    df = spark.createDataFrame([(1.0, None)], "a double, b double")
    with pytest.raises(Exception):
        S.assembler(["a", "b"]).transform(df).collect()
    nan = spark.createDataFrame([(1.0, NAN)], "a double, b double")
    with pytest.raises(Exception):
        S.assembler(["a", "b"]).transform(nan).collect()
    # The library's assembly leaves such rows out instead.
    assert S.assemble_features(df.union(nan), ["a", "b"]).count() == 0


def test_min_max_scaler(spark):
    fit_rows = S.assembler(["a", "b"]).transform(spark.createDataFrame([(1.0, 7.0), (2.0, 7.0)], "a double, b double"))
    new_rows = S.assembler(["a", "b"]).transform(spark.createDataFrame([(3.0, 7.0)], "a double, b double"))
    model = S.min_max_scaler().fit(fit_rows)
    assert list(model.transform(new_rows).first()[S.SCALED]) == [2.0, 0.5]


def test_standard_scaler_does_not_centre(spark):
    rows = S.assembler(["a", "b"]).transform(
        spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a double, b double")
    )
    out = [list(r[S.SCALED]) for r in S.standard_scaler().fit(rows).transform(rows).collect()]
    assert out == [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]


def test_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (6.0, 4.0)], "label double, prediction double")
    row = M.regression_metrics(df).first()
    assert row["n_test"] == 4
    assert row["rmse"] == pytest.approx(1.224745, abs=1e-6)
    assert row["mae"] == pytest.approx(1.0)
    assert row["r2"] == pytest.approx(0.571429, abs=1e-6)


def test_metrics_empty_and_constant(spark):
    empty = spark.createDataFrame([], "label double, prediction double")
    row = M.regression_metrics(empty).first()
    assert row["n_test"] == 0 and row["rmse"] is None and row["mae"] is None and row["r2"] is None
    const = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "label double, prediction double")
    row = M.regression_metrics(const).first()
    assert row["rmse"] == pytest.approx(1.0) and row["r2"] is None


def test_column_null_counts(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 1), ("  ", NAN, None), (None, None, 2), ("", 2.0, 3)], "t string, d double, i int"
    )
    rows = {r["column_name"]: tuple(r)[1:] for r in P.column_null_counts(df).collect()}
    assert rows == {"t": (1, 0, 2), "d": (1, 1, 0), "i": (1, 0, 0)}


def test_rule_report_counts_rows_as_distinct_does(spark):
    row = dict.fromkeys(RAW_SCHEMA.names) | {"trip_id": 1}
    changes = [
        {},
        {"medallion": "A"},
        {"hack_license": "A"},  # the same text one column further
        {"medallion": "", "hack_license": "A"},
        {"medallion": "a"},
        {"passenger_count": 1},
        {"trip_time_in_secs": 1},
        {"trip_distance": 0.0},
        {"trip_distance": -0.0},  # equals 0.0
        {"trip_distance": NAN},
        {"pickup_longitude": NAN},
    ]
    rows = spark.createDataFrame([tuple((row | c).values()) for c in changes * 2], RAW_SCHEMA)
    # Made-up damage: two texts that are not UTF-8 and differ in one byte.
    damaged = [rows.limit(1).withColumn("medallion", F.expr(f"cast(X'{byte}' as string)")) for byte in ("FE", "FF")]
    rows = rows.union(damaged[0]).union(damaged[1])
    report = {r["rule"]: (r["kept"], r["removed"]) for r in P.cleaning_rule_report(rows).collect()}
    assert report["drop_duplicate_rows"] == (12, 12) and rows.distinct().count() == 12
    assert report["filter_nonzero_distance"] == (2, 22) and report["filter_passenger_range"] == (2, 22)
    assert {r[1:] for r in map(tuple, P.cleaning_rule_report(rows.limit(0)).collect())} == {(0, 0)}


def test_first_failure_order(spark):
    df = spark.createDataFrame(
        [
            (600, 1, -74.0, 40.7, -74.0, 40.7),
            (30, 0, 0.0, 0.0, 0.0, 0.0),
            (600, 9, 0.0, 0.0, 0.0, 0.0),
            (600, 2, -74.0, 40.7, None, None),
            (None, 2, -74.0, 40.7, -74.0, 40.7),
        ],
        "trip_time_in_secs bigint, passenger_count int, pickup_longitude double, pickup_latitude double, "
        "dropoff_longitude double, dropoff_latitude double",
    )
    reasons = [r["reason"] for r in P.tag_gbt_failures(df).collect()]
    assert reasons == [None, "duration", "passengers", "bounding_box", "duration"]


def test_preview_orders_nulls_first_and_nan_last(spark):
    df = spark.createDataFrame([(2, 1.0), (1, NAN), (1, 0.5), (None, 9.0), (1, None)], "k bigint, x double")
    out = [tuple(r) for r in C.preview_rows(df, 4, ["k", "x"]).collect()]
    assert out[0] == (None, 9.0)
    assert out[1] == (1, None)
    assert out[2] == (1, 0.5)
    assert out[3][0] == 1 and math.isnan(out[3][1])


def test_move_and_drop_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert C.move_column_first(df, "c").columns == ["c", "a", "b"]
    assert C.drop_columns(df, ["b", "not_there"]).columns == ["a", "c"]
    padded = df.withColumnsRenamed({"a": " a ", "b": "b  "})
    assert C.trim_column_names(padded).columns == ["a", "b", "c"]


def test_cast_label_exact_to_two_to_the_24(spark):
    df = spark.createDataFrame([(16777216,), (16777215,), (None,)], "t bigint")
    out = [r[0] for r in df.select(F.col("t").cast("float")).collect()]
    assert out == [16777216.0, 16777215.0, None]
