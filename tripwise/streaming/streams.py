"""Streaming versions of the export, the de-duplication, request scoring and model monitoring.

* **Export** reads raw trip records as they arrive, applies the export's
  rules and appends CSV. Ids must be unique across batches, so each
  micro-batch is written by ``foreachBatch`` with ids from its own block
  (``batch << 34`` onwards) into its own ``batch_id=N`` folder. A batch that
  is replayed after a restart overwrites its own folder, so no row is written
  twice.
* **De-duplication** keeps, in the state store, one SHA-256 digest per
  distinct row seen so far, not the row itself: rows are up to thousands of
  characters wide (junk licence texts), the digest is 32 bytes. There is no
  watermark, since repeats may arrive at any time; the state grows with the
  number of distinct rows, so a RocksDB state store suits large inputs.
* **Scoring** loads the saved pipeline once and applies it to each batch of
  requests; the file sink's log makes the output exactly-once.
* **Monitoring** scores finished trips as they are delivered, in the same way,
  for ``plans.monitoring.daily_errors`` to read.

All of them read a Parquet file source (a folder or a pattern) with a declared
schema and ``maxFilesPerTrigger`` bounding each micro-batch (1,000 files by
default), so that catching up on a large backlog runs as a series of bounded
batches rather than one batch holding everything.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripwise.operators.digest import row_digest
from tripwise.operators.ids import with_batch_ids
from tripwise.plans.export import export_selection
from tripwise.plans.monitoring import score_deliveries
from tripwise.plans.scoring import score_requests
from tripwise.sources.csv_files import ROUND_TRIP_OPTIONS, hide_breaks

# Files per micro-batch when catching up on a backlog.
MAX_FILES_PER_TRIGGER = 1000


def _source(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def _append(rows: DataFrame, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Append a stream's rows as Parquet, each exactly once."""
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def start_export_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the continuous export of raw records to CSV under ``output``.

    Each batch goes to ``output/batch_id=N`` with a header; read the export
    back with :func:`tripwise.sources.csv_files.read_csv` on the folder.
    """
    rows = export_selection(_source(spark, source, schema, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{output}/batch_id={batch_id}"
        numbered, backing = with_batch_ids(batch, batch_id, "id")
        try:
            # a replayed batch replaces what an earlier try left in its own folder
            hide_breaks(numbered).write.mode("overwrite").options(**ROUND_TRIP_OPTIONS).csv(target)
        finally:
            backing.unpersist()

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def start_dedupe_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the continuous removal of repeated rows into Parquet under ``output``."""
    rows = _source(spark, source, schema, max_files_per_trigger)
    keyed = rows.withColumn("_digest", row_digest(rows))
    distinct = keyed.dropDuplicates(["_digest"]).drop("_digest")
    return _append(distinct, output, checkpoint, available_now)


def start_scoring_stream(
    spark: SparkSession,
    model: PipelineModel,
    source: str,
    schema: T.StructType,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start continuous scoring of trip requests into Parquet under ``output``."""
    return _append(score_requests(model, _source(spark, source, schema, max_files_per_trigger)), output, checkpoint, available_now)


def start_monitoring_stream(
    spark: SparkSession,
    model: PipelineModel,
    source: str,
    schema: T.StructType,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start continuous scoring of delivered trips into Parquet under ``output``."""
    return _append(score_deliveries(model, _source(spark, source, schema, max_files_per_trigger)), output, checkpoint, available_now)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now stream to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))
