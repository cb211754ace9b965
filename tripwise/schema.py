"""Column layouts of the trip tables and the constants the cleaning rules use."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trip layout, in file order: trip number, taxi, licence, vendor, rate,
# store-and-forward flag, pickup and dropoff texts, passengers, duration,
# distance and the two endpoints.
RAW_COLUMNS = (
    "trip_id",
    "medallion",
    "hack_license",
    "vendor_id",
    "rate_code",
    "store_and_fwd_flag",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_time_in_secs",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("medallion", T.StringType()),
        T.StructField("hack_license", T.StringType()),
        T.StructField("vendor_id", T.StringType()),
        T.StructField("rate_code", T.StringType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pickup_datetime", T.StringType()),
        T.StructField("dropoff_datetime", T.StringType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_time_in_secs", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
    ]
)

# Filtered (exported) trip layout: a row number replaces the identifying
# columns and the times are parsed.
FILTERED_COLUMNS = (
    "id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_time_in_secs",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

FILTERED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("vendor_id", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_time_in_secs", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
    ]
)

# The export of raw records keeps the time texts as they were given.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("vendor_id", T.StringType()),
        T.StructField("pickup_datetime", T.StringType()),
        T.StructField("dropoff_datetime", T.StringType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_time_in_secs", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
    ]
)

# Columns that identify the taxi or driver or are never used by a model.
UNUSED_COLUMNS = ("medallion", "hack_license", "rate_code", "store_and_fwd_flag")

# The export also drops the source trip number; a fresh row id replaces it.
EXPORT_DROPPED_COLUMNS = ("trip_id",) + UNUSED_COLUMNS

LABEL = "trip_time_in_secs"

# Approximate bounding box of the city, bounds included.
CITY_BOX = {
    "lat_min": 40.4774,
    "lat_max": 40.9176,
    "lon_min": -74.2591,
    "lon_max": -73.7004,
}

# Endpoints as (longitude column, latitude column) pairs.
ENDPOINTS = (
    ("pickup_longitude", "pickup_latitude"),
    ("dropoff_longitude", "dropoff_latitude"),
)

COORDINATES = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
