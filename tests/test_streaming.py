"""Streams resume after a stop with no lost or repeated rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripwise.jobs.cleaning import latest_trip_versions
from tripwise.jobs.models import train_and_save_linear
from tripwise.jobs.streams import live_model_error
from tripwise.models.stages import load_model
from tripwise.operators.digest import row_digest
from tripwise.plans.export import export_selection
from tripwise.plans.monitoring import daily_errors, score_deliveries
from tripwise.plans.scoring import score_requests
from tripwise.schema import EXPORT_SCHEMA
from tripwise.sources.csv_files import read_csv
from tripwise.sources.tables import read_table, table_path
from tripwise.storage import file_glob
from tripwise.streaming import streams as ST


def split_into_files(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files in arrival order, one folder each."""
    ordered = df.withColumn("_n", F.monotonically_increasing_id())
    bounds = ordered.agg(F.min("_n"), F.max("_n")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    out = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        ordered.where((F.col("_n") >= lo + i * step) & (F.col("_n") < lo + (i + 1) * step)).drop("_n").coalesce(
            1
        ).write.parquet(path)
        out.append(path)
    return out


def landed(parts: list[str], inbox: str, upto: int) -> None:
    """Move the first ``upto`` prepared files into the stream's source folder."""
    for i, part in enumerate(parts[:upto]):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                target = os.path.join(inbox, f"{i:03d}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(part, name), target)


def test_dedupe_stream_restart_matches_batch(spark, odd):
    raw = read_table(spark, odd, "trip_records")
    work = tempfile.mkdtemp(prefix="tripwise-stream-")
    parts = split_into_files(raw, os.path.join(work, "parts"), 4)
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    for upto in (2, 4):  # stop after half the files, then resume
        landed(parts, inbox, upto)
        ST.run_to_completion(ST.start_dedupe_stream(spark, inbox, raw.schema, out, ck, max_files_per_trigger=1))
    got = spark.read.schema(raw.schema).parquet(out)
    expected = raw.distinct()
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_export_stream_restart_matches_batch(spark, odd):
    raw = read_table(spark, odd, "trip_records")
    work = tempfile.mkdtemp(prefix="tripwise-stream-")
    parts = split_into_files(raw, os.path.join(work, "parts"), 3)
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    for upto in (1, 3):
        landed(parts, inbox, upto)
        ST.run_to_completion(ST.start_export_stream(spark, inbox, raw.schema, out, ck, max_files_per_trigger=1))
    # A replay of an already committed batch writes nothing new.
    ST.run_to_completion(ST.start_export_stream(spark, inbox, raw.schema, out, ck, max_files_per_trigger=1))
    got = read_csv(spark, out, EXPORT_SCHEMA).select(*[f.name for f in EXPORT_SCHEMA.fields])
    assert got.select("id").distinct().count() == got.count()
    expected = export_selection(raw)
    rows = got.drop("id")
    assert rows.count() == expected.count()
    assert rows.exceptAll(expected).count() == 0 and expected.exceptAll(rows).count() == 0


def test_replayed_batch_without_marker_is_not_doubled(spark, odd, tmp_path):
    """Two runs with fresh checkpoints write the same batch into one folder."""
    schema = read_table(spark, odd, "trip_records").schema
    source = file_glob(table_path(odd, "trip_records"))
    for run in ("one", "two"):
        ST.run_to_completion(ST.start_export_stream(spark, source, schema, f"{tmp_path}/out", f"{tmp_path}/{run}"))
        for marker in (tmp_path / "out").glob("*/_SUCCESS"):
            marker.unlink()
    rows = read_csv(spark, f"{tmp_path}/out", EXPORT_SCHEMA, escaped_breaks=True)
    assert rows.count() == rows.select("id").distinct().count() > 0


def test_digest_tells_microseconds_apart(spark):
    times = spark.sql("select explode(array(timestamp_ntz'2013-01-01 00:00:00.123456', timestamp_ntz'2013-01-01 00:00:00.123457')) t")
    digests = [r[0] for r in times.select(row_digest(times)).collect()]
    assert len(set(digests)) == 2 and all(len(d) == 32 for d in digests)


@pytest.fixture(scope="module")
def model_path(spark, sf001, tmp_path_factory) -> str:
    return train_and_save_linear(spark, sf001, f"{tmp_path_factory.mktemp('model')}/model")


def test_scoring_stream_restart_matches_batch(spark, odd, tmp_path, model_path):
    pending, model = read_table(spark, odd, "pending_trips"), load_model(model_path)
    parts, inbox = split_into_files(pending, f"{tmp_path}/parts", 3), f"{tmp_path}/inbox"
    os.makedirs(inbox)
    for upto in (1, 3, 3):
        landed(parts, inbox, upto)
        ST.run_to_completion(ST.start_scoring_stream(spark, model, inbox, pending.schema, f"{tmp_path}/out", f"{tmp_path}/ck"))
    got, expected = spark.read.parquet(f"{tmp_path}/out"), score_requests(model, pending)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_live_error_follows_corrections_in_any_order(spark, odd, tmp_path, model_path):
    deliveries, model = read_table(spark, odd, "trip_deliveries"), load_model(model_path)
    scored = score_deliveries(model, latest_trip_versions(spark, odd)).where("prediction is not null").toPandas()
    scored["miss"] = scored.prediction - scored.secs
    expected = {
        day: (len(rows), rows.secs.mean(), rows.prediction.mean(), (rows.miss**2).mean() ** 0.5, rows.miss.abs().mean())
        for day, rows in scored.groupby("pickup_date")
    }
    parts, inbox = split_into_files(deliveries.orderBy(F.xxhash64("delivery_no")), f"{tmp_path}/parts", 3), f"{tmp_path}/inbox"
    os.makedirs(inbox)
    for upto in (2, 3):  # stop in between, then resume
        landed(parts, inbox, upto)
        ST.run_to_completion(ST.start_monitoring_stream(spark, model, inbox, deliveries.schema, f"{tmp_path}/out", f"{tmp_path}/ck", 1))
    for report in (daily_errors(spark.read.parquet(f"{tmp_path}/out")), live_model_error(spark, odd, model_path)):
        got = {r[0]: tuple(r)[1:] for r in report.collect()}
        assert got.keys() == expected.keys() and len(got) > 1
        assert all(got[day] == pytest.approx(expected[day]) for day in got)
