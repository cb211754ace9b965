"""CSV files and CSV line tables: round trips, headers, widths and cell types."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripwise.jobs import csv as csv_jobs
from tripwise.plans.export import export_trips
from tripwise.schema import FILTERED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from tripwise.sources import csv_files, csv_lines
from tripwise.sources.tables import read_table
from tripwise.storage import count_data_files

NAN = float("nan")


def new_dir() -> str:
    return tempfile.mkdtemp(prefix="tripwise-csv-")


def test_sink_round_trip_is_exact(spark, odd):
    trips = read_table(spark, odd, "filtered_trips")
    back = csv_jobs.csv_sink(spark, odd)
    assert back.schema == FILTERED_SCHEMA or [f.dataType for f in back.schema] == [f.dataType for f in FILTERED_SCHEMA]
    assert back.count() == trips.count()
    assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0


def test_sink_keeps_null_empty_nan_and_microseconds(spark):
    rows = [
        (1, None, "2013-01-01 10:00:00.123456", 1.5),
        (2, "", "2013-01-01 10:00:01", NAN),
        (3, " VTS ", None, 0.1 + 0.2),
    ]
    df = spark.createDataFrame(rows, "id bigint, vendor_id string, t string, x double").withColumn(
        "t", F.col("t").cast("timestamp_ntz")
    )
    path = os.path.join(new_dir(), "out")
    csv_files.write_csv(df, path, num_files=2)
    back = {r["id"]: r for r in csv_files.read_csv(spark, path, df.schema).collect()}
    assert back[1]["vendor_id"] is None and back[2]["vendor_id"] == "" and back[3]["vendor_id"] == " VTS "
    assert back[1]["t"].microsecond == 123456 and back[3]["t"] is None
    assert math.isnan(back[2]["x"]) and back[3]["x"] == 0.1 + 0.2


def test_sink_writes_exact_file_count_with_headers(spark, sf001):
    path = os.path.join(new_dir(), "out")
    csv_files.write_csv(read_table(spark, sf001, "filtered_trips"), path, num_files=3)
    assert count_data_files(spark, path, ".csv") == 3
    for name in os.listdir(path):
        if name.endswith(".csv"):
            with open(os.path.join(path, name)) as fh:
                assert fh.readline().startswith("id,vendor_id,pickup_datetime")


def test_sink_refuses_existing_folder(spark):
    path = new_dir()
    df = spark.createDataFrame([(1,)], "id bigint")
    with pytest.raises(Exception):
        csv_files.write_csv(df, path)


def write_file(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_inference_and_padded_headers(spark):
    folder = new_dir()
    write_file(folder, "a.csv", "k,f,t,x\n1,2.5,2013-01-01 10:00:00,a\n")
    typed = csv_files.read_csv_inferred(spark, os.path.join(folder, "a.csv"))
    assert [f.dataType.typeName() for f in typed.schema] == ["integer", "double", "timestamp_ntz", "string"]
    write_file(folder, "b.csv", "k, f, t, x\n2,3.5,2013-01-02 10:00:00,b\n")
    both = csv_files.read_csv_inferred(spark, folder)
    assert both.count() == 2


def test_declared_read_rejects_reordered_header(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("x", T.StringType())])
    folder = new_dir()
    write_file(folder, "a.csv", "k,x\n1,a\n")
    assert csv_files.read_csv(spark, folder, schema).count() == 1
    other = new_dir()
    write_file(other, "b.csv", "x,k\na,1\n")
    with pytest.raises(Exception):
        csv_files.read_csv(spark, other, schema).collect()
    with pytest.raises(Exception):
        csv_files.read_csv(spark, other, schema, trim_spaces=True).collect()
    padded = new_dir()
    write_file(padded, "c.csv", "k, x\n2, b\n")
    with pytest.raises(Exception):
        csv_files.read_csv(spark, padded, schema).collect()
    assert [tuple(r) for r in csv_files.read_csv(spark, padded, schema, trim_spaces=True).collect()] == [(2, "b")]


RAW_HEADER = ",".join(RAW_COLUMNS)
GOOD = "7,M,H,CMT,1,N,2013-01-01 10:00:00,2013-01-01 10:10:00,1,600,2.5,-73.9,40.7,-73.95,40.75"


def lines_frame(spark, files: dict[str, list[str]]):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_parse_lines_reasons(spark):
    # Made-up CSV lines covering each failure.
    files = {
        "raw/a.csv": [
            RAW_HEADER + "\r",
            GOOD + "\r",
            "",
            "\r",
            GOOD.replace(",CMT,", ',"CMT",'),
            GOOD + ",,",
            GOOD.rsplit(",", 1)[0],
            GOOD.replace(",1,600,", ",NA,600,"),
            GOOD.replace(",2.5,", ",nan,"),
            GOOD.replace(",2.5,", ",NaN,"),
            GOOD.replace("7,M", "99999999999999999999,M"),
            GOOD.replace(",-73.9,", ",,"),
            "#" + "é" * 50,
        ],
        "raw/b.csv": [" trip_id , medallion," + RAW_HEADER.split(",", 2)[2], GOOD],
        "raw/c.csv": [RAW_HEADER.replace("medallion,hack_license", "hack_license,medallion"), GOOD],
    }
    parsed = csv_lines.parse_lines(lines_frame(spark, files), RAW_SCHEMA)
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in parsed.lines.collect()}
    assert reasons == {
        ("raw/a.csv", 2): None,
        ("raw/a.csv", 5): None,
        ("raw/a.csv", 6): "width",
        ("raw/a.csv", 7): "width",
        ("raw/a.csv", 8): "type",
        ("raw/a.csv", 9): "type",
        ("raw/a.csv", 10): None,
        ("raw/a.csv", 11): "type",
        ("raw/a.csv", 12): None,
        ("raw/a.csv", 13): "width",
        ("raw/b.csv", 2): None,
        ("raw/c.csv", 2): "header",
    }
    rows = parsed.rows.collect()
    assert len(rows) == 8  # every good-width line of a good file, bad cells as null
    vendors = sorted(r["vendor_id"] for r in rows)
    assert vendors.count("CMT") == 8
    assert [r["file_name"] for r in parsed.rejected_files.collect()] == ["raw/c.csv"]


def test_header_classification(spark):
    files = {
        "raw/exact.csv": [RAW_HEADER],
        "raw/padded.csv": [", ".join(RAW_COLUMNS) + "\r"],
        "raw/reordered.csv": [RAW_HEADER.replace("medallion,hack_license", "hack_license,medallion"), "", GOOD],
        "raw/other.csv": ["a,b,c"],
        "filtered/x.csv": ["id,vendor_id", "1,CMT"],
    }
    out = csv_lines.classify_headers(
        lines_frame(spark, files), [("raw/", "raw", RAW_COLUMNS)], ("filtered", ("id", "vendor_id"))
    )
    got = {r["file_name"]: (r["layout"], r["header_status"], r["data_lines"]) for r in out.collect()}
    assert got == {
        "raw/exact.csv": ("raw", "exact", 0),
        "raw/padded.csv": ("raw", "padded", 0),
        "raw/reordered.csv": ("raw", "reordered", 1),
        "raw/other.csv": ("raw", "other", 0),
        "filtered/x.csv": ("filtered", "exact", 1),
    }


def test_header_names_are_trimmed_not_changed(spark):
    out = csv_lines.header_names(lines_frame(spark, {"f.csv": [" Id ,vendor_id \r", "1,2"]})).collect()
    assert [(r["position"], r["raw_name"], r["name"]) for r in out] == [(1, " Id ", "Id"), (2, "vendor_id ", "vendor_id")]


def test_glob_selects_one_level(spark):
    lines = lines_frame(spark, {"raw/a.csv": ["x"], "raw/sub/b.csv": ["x"], "raw/c.txt": ["x"]})
    names = [r[0] for r in csv_lines.select_files(lines, "raw/*.csv").select("file_name").collect()]
    assert names == ["raw/a.csv"]


def test_export_round_trip_keeps_texts(spark, odd):
    raw = read_table(spark, odd, "trip_records")
    path = os.path.join(new_dir(), "export")
    back = export_trips(raw, path)
    expected = raw.where((F.col("trip_distance") != 0) & (F.col("passenger_count") != 0)).drop(
        "trip_id", "medallion", "hack_license", "rate_code", "store_and_fwd_flag"
    )
    assert back.select("id").distinct().count() == back.count()
    got = back.drop("id")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def write_line_table(lines_df, folder: str) -> None:
    """Write each file of a line table back out as a text file under ``folder``."""
    by_file: dict[str, list[tuple[int, str]]] = {}
    for r in lines_df.collect():
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, rows in by_file.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(rows)) + "\n")


def test_files_land_as_the_same_line_table(spark, sf001):
    table = read_table(spark, sf001, "trip_csv_lines")
    root = new_dir()
    write_line_table(table, root)
    landed = csv_lines.read_lines(spark, os.path.join(root, "*", "*.csv"), root)
    expected = table.select("file_name", "line_no", csv_lines.strip_cr("line").alias("line"))
    assert landed.count() == expected.count()
    assert landed.exceptAll(expected).count() == 0 and expected.exceptAll(landed).count() == 0


def test_line_numbers_across_splits(spark):
    root = new_dir()
    # Made-up file, large enough to be read in several splits.
    lines = [f"{i},{'x' * 50}" for i in range(1, 20001)]
    write_file(root, "big.csv", "\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert spark.read.text(os.path.join(root, "big.csv")).rdd.getNumPartitions() > 1
        landed = csv_lines.read_lines(spark, os.path.join(root, "big.csv"), root)
        bad = landed.where(F.split("line", ",")[0].cast("int") != F.col("line_no")).count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert bad == 0 and landed.count() == 20000


def test_file_quarantine_equals_line_table_quarantine(spark, sf01):
    from tests.compare import assert_same_rows
    from tripwise.jobs import reference_sql

    root = new_dir()
    write_line_table(read_table(spark, sf01, "trip_csv_lines"), root)
    out = csv_jobs.csv_file_quarantine(spark, root)
    assert_same_rows(out, reference_sql("csv_ingest_quarantine"), sf01)


def test_sink_keeps_line_breaks_and_backslashes(spark, tmp_path):
    rows = spark.createDataFrame([("a\nb", 1), ("c\r", 2), ("\\n\\s\\", 3), ("\r\n", 4)], "t string, k int")
    csv_files.write_csv(rows, f"{tmp_path}/out")
    back = csv_files.read_csv(spark, f"{tmp_path}/out", rows.schema, escaped_breaks=True)
    assert sorted(back.collect()) == sorted(rows.collect())


@pytest.mark.parametrize(("rows", "files"), [(2, 5), (40, 20)])
def test_sink_writes_as_many_files_as_asked(spark, tmp_path, rows, files):
    csv_files.write_csv(spark.range(rows).repartition(40), f"{tmp_path}/out", files)
    assert len(list((tmp_path / "out").glob("*.csv"))) == files
    assert csv_files.read_csv(spark, f"{tmp_path}/out", spark.range(1).schema).count() == rows


def test_lines_survive_another_split_size(spark, tmp_path):
    (tmp_path / "big.csv").write_text("".join(f"{i}\n" for i in range(1, 400_001)))
    before = spark.conf.get("spark.sql.files.minPartitionNum", None)
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        lines = csv_lines.read_lines(spark, f"file:{tmp_path}/big.csv", f"file://{tmp_path}")
        spark.conf.set("spark.sql.files.minPartitionNum", "64")
        assert lines.where("line_no = cast(line as int)").count() == 400_000
    finally:
        spark.conf.set("spark.sql.files.minPartitionNum", before) if before else spark.conf.unset("spark.sql.files.minPartitionNum")


def test_a_folder_of_parts_lands_as_one_file(spark, tmp_path):
    lines = spark.range(1, 5001, numPartitions=4).select(F.col("id").cast("string"))
    lines.write.text(f"{tmp_path}/raw/big.csv")
    (tmp_path / "raw" / "plain.csv").write_text("1\n2\n")
    assert len(list((tmp_path / "raw" / "big.csv").glob("part-*"))) == 4
    landed = csv_lines.read_lines(spark, f"file:{tmp_path}/raw/*", f"file://{tmp_path}")
    assert landed.where("line_no = cast(line as int)").groupBy("file_name").count().orderBy("file_name").collect() == [
        ("raw/big.csv", 5000),
        ("raw/plain.csv", 2),
    ]


def test_quarantine_keeps_the_text_and_the_accepted_table_no_reason(spark, sf001, tmp_path):
    csv_jobs.csv_ingest_quarantine(spark, sf001, f"{tmp_path}/q").collect()
    bad = spark.read.parquet(f"{tmp_path}/q/quarantine")
    assert bad.columns == ["file_name", "line_no", "reason", "line"] and bad.where("line is null").count() == 0
    assert "reason" not in spark.read.parquet(f"{tmp_path}/q/accepted").columns
