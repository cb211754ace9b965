"""An archive of delivered trip files, stored by the month in which trips began.

Every delivery writes its rows to a folder of its own and then records its files
in a small ledger. Readers see only recorded deliveries, so one that broke off
leaves nothing behind and can simply be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions.time import local_time
from tripwise.operators.joins import join_lookup
from tripwise.storage import path_exists


def month_of(time_text: str) -> Column:
    """Year and month of a time text, as yyyy-MM; 'unknown' if it does not parse."""
    return F.coalesce(F.substring(local_time(time_text).cast("string"), 1, 7), F.lit("unknown"))


def deliver(trips: DataFrame, archive: str, time_column: str = "pickup_datetime") -> None:
    """Add trips to an archive, but for those of files that it already holds.

    ``trips`` needs ``file_name``. One delivery at a time may write to an archive.
    """
    spark, ledger, delivery = trips.sparkSession, f"{archive}/ledger", uuid.uuid4().hex
    if path_exists(spark, ledger):
        stored = spark.read.parquet(ledger).select("file_name", F.lit(True).alias("_stored"))
        trips = join_lookup(trips, stored, "file_name", "left").where("_stored is null").drop("_stored")
    folder = f"{archive}/trips/delivery=id-{delivery}"
    trips.withColumn("month", month_of(time_column)).write.partitionBy("month").parquet(folder)
    written = spark.read.schema("file_name string").parquet(folder).distinct()
    written.withColumn("delivery", F.lit(f"id-{delivery}")).coalesce(1).write.mode("append").parquet(ledger)


def read_archive(spark: SparkSession, archive: str, schema: T.StructType) -> DataFrame:
    """The archived trips with file_name and month; a filter on month reads only that month's files."""
    deliveries = [row[0] for row in spark.read.parquet(f"{archive}/ledger").select("delivery").distinct().collect()]
    layout = T.StructType([T.StructField("file_name", T.StringType()), *schema.fields])
    layout = layout.add("delivery", T.StringType()).add("month", T.StringType())
    trips = spark.read.schema(layout).parquet(f"{archive}/trips")
    return trips.where(F.col("delivery").isin(deliveries)).drop("delivery")
