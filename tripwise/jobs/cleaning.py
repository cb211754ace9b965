"""Cleaning and profiling jobs over raw trip records and filtered trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.time import local_time
from tripwise.operators import cleaning as C
from tripwise.operators import profiling as P
from tripwise.operators.clashes import count_clashes
from tripwise.schema import RAW_COLUMNS, UNUSED_COLUMNS
from tripwise.sources.tables import FILTERED_TRIPS, PENDING_TRIPS, TRIP_DELIVERIES, TRIP_RECORDS, read_table
from tripwise.storage import new_run_folder


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRIP_RECORDS)


def _filtered(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FILTERED_TRIPS)


def drop_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records without the unused columns, keeping rows with no null or NaN."""
    return C.drop_null_rows(C.drop_columns(_raw(spark, folder), UNUSED_COLUMNS))


def filter_nonzero_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records whose passenger count is not zero."""
    return C.filter_nonzero_passengers(_raw(spark, folder))


def filter_nonzero_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records whose distance is not zero."""
    return C.filter_nonzero_distance(_raw(spark, folder))


def filter_duration_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records lasting more than one minute and at most two hours."""
    return C.duration_wide(_raw(spark, folder))


def filter_duration_narrow(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records lasting more than 30 and less than 3000 seconds."""
    return C.duration_narrow(_raw(spark, folder))


def filter_passenger_range(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records carrying one to six passengers."""
    return C.passenger_range(_raw(spark, folder))


def filter_distance_range(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records with a distance above 0 and below 50."""
    return C.distance_range(_raw(spark, folder))


def filter_bounding_box(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records whose pickup and dropoff both lie in the city box."""
    return C.filter_bounding_box(_raw(spark, folder))


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct raw record."""
    return C.drop_duplicate_rows(_raw(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five raw records ordered by trip_id, then every other column."""
    return C.preview_rows(_raw(spark, folder), 5, order_by=list(RAW_COLUMNS))


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records without the identifying and unused columns."""
    return C.drop_columns(_raw(spark, folder), UNUSED_COLUMNS)


def add_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records with a unique 64-bit id appended."""
    return C.add_row_id(_raw(spark, folder), "id")


def move_column_first(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records with their last column, dropoff_latitude, moved to the front."""
    return C.move_column_first(_raw(spark, folder), "dropoff_latitude")


def parse_trip_times(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup and dropoff texts with their parsed local date-times (null if unreadable)."""
    return _raw(spark, folder).select(
        "trip_id",
        "pickup_datetime",
        local_time("pickup_datetime").alias("pickup_time"),
        "dropoff_datetime",
        local_time("dropoff_datetime").alias("dropoff_time"),
    )


def dedupe_then_number(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw records (without the unused columns), numbered afterwards."""
    return C.dedupe_then_number(C.drop_columns(_raw(spark, folder), UNUSED_COLUMNS), "id")


def clean_trips_for_gbt(spark: SparkSession, folder: str) -> DataFrame:
    """Filtered trips passing the boosted-tree rules: duration, passengers, city box."""
    return C.clean_for_gbt(_filtered(spark, folder))


def clean_trips_for_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Filtered trips passing the least-squares rules: duration and distance."""
    return C.clean_for_linear(_filtered(spark, folder))


def cleaning_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each cleaning rule keeps and removes when applied alone to raw records."""
    return P.cleaning_rule_report(_raw(spark, folder))


def column_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, NaN and blank texts per column of the raw records."""
    return P.column_null_counts(_raw(spark, folder))


def quarantine_invalid_trips(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Route raw records failing the boosted-tree rules to a quarantine.

    Passing rows go unchanged to a clean table and failing rows, with the
    first failing rule, to a quarantine table, both under ``output`` or a new
    run folder. Returns trip_id and reason (null when clean) for
    every input row, read back from the two tables.
    """
    out = output or new_run_folder(spark, "quarantine_invalid_trips")
    clean, quarantine = P.route_by_reason(P.tag_gbt_failures(_raw(spark, folder)), out)
    passed = spark.read.parquet(clean).select("trip_id", F.lit(None).cast("string").alias("reason"))
    return passed.union(spark.read.parquet(quarantine).select("trip_id", "reason"))


def latest_pending_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of each pending trip request.

    Requests are retried with a later received_at and sometimes repeated
    exactly; keeping one row per request_id, the last received, means each
    request is scored once with its newest details.
    """
    return C.latest_per_key(read_table(spark, folder, PENDING_TRIPS), "request_id", "received_at")


def latest_trip_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The last correction of each delivered trip, so that models train on corrected values."""
    return C.last_correction(read_table(spark, folder, TRIP_DELIVERIES), "trip_id", "delivery_no", ["received_at"])


def taxi_time_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """How many trips of the same taxi each delivered trip overlaps, to leave out durations from wrong clocks."""
    trips = latest_trip_versions(spark, folder)
    return count_clashes(trips, "trip_id", "medallion", local_time("pickup_datetime"), local_time("dropoff_datetime"))


def area_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """The city's travel-time matrix: trips and median duration between every two areas.

    An area is a square of a hundredth of a degree. Rides pass the boosted-tree
    cleaning rules first.
    """
    areas = [
        F.floor(F.col(f"{end}_{axis}") * 100).cast("int").alias(f"{end}_{axis[:3]}")
        for end in ("pickup", "dropoff")
        for axis in ("latitude", "longitude")
    ]
    return C.clean_for_gbt(read_table(spark, folder, FILTERED_TRIPS)).groupBy(*areas).agg(
        F.count("*").alias("trips"), F.median("trip_time_in_secs").alias("median_secs")
    )
