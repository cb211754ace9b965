"""Calendar and distance features as native Spark column expressions.

All calendar parts are read from a ``TIMESTAMP_NTZ`` pickup time as written,
with no time-zone shift. Weekdays follow Spark's numbering: 1 = Sunday,
2 = Monday ... 7 = Saturday. The expressions stay inside whole-stage code
generation; there is no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weekday indicator columns, Sunday first, as numbered by dayofweek (1..7).
WEEKDAY_NAMES = (
    "Day_Sunday",
    "Day_Monday",
    "Day_Tuesday",
    "Day_Wednesday",
    "Day_Thursday",
    "Day_Friday",
    "Day_Saturday",
)

# Calendar and distance feature columns in the order the feature table lists them.
CALENDAR_FEATURES = (
    "pickup_hour",
    "pickup_minute",
    "pickup_month",
    "day_of_week",
    "is_weekend",
    "weekend_hour_interaction",
    "log_trip_distance",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pickup_hour(ts: Column | str) -> Column:
    """Hour of day, 0-23; null for a null time."""
    return F.hour(_col(ts))


def pickup_minute(ts: Column | str) -> Column:
    """Minute of the hour, 0-59; null for a null time."""
    return F.minute(_col(ts))


def pickup_month(ts: Column | str) -> Column:
    """Month, 1-12; null for a null time."""
    return F.month(_col(ts))


def day_of_week(ts: Column | str) -> Column:
    """Weekday number, 1 = Sunday ... 7 = Saturday; null for a null time."""
    return F.dayofweek(_col(ts))


def is_weekend(ts: Column | str) -> Column:
    """1 on Saturday or Sunday, else 0; a null time gives 0."""
    return F.when(day_of_week(ts).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def weekend_hour(ts: Column | str) -> Column:
    """Hour of day on weekends and 0 on weekdays; null for a null time."""
    return pickup_hour(ts) * is_weekend(ts)


def weekday_indicators(ts: Column | str) -> dict[str, Column]:
    """Seven 0/1 columns, one per weekday; all 0 for a null time."""
    day = day_of_week(ts)
    return {
        name: day.eqNullSafe(number).cast("int")
        for number, name in enumerate(WEEKDAY_NAMES, start=1)
    }


def log_distance(distance: Column | str) -> Column:
    """ln(distance + 1); null for null or distance <= -1, NaN for NaN."""
    return F.log1p(_col(distance))


def with_calendar_features(df: DataFrame, ts: Column | str, distance: Column | str = "trip_distance") -> DataFrame:
    """Append every calendar and distance feature in one projection."""
    return df.withColumns(
        {
            "pickup_hour": pickup_hour(ts),
            "pickup_minute": pickup_minute(ts),
            "pickup_month": pickup_month(ts),
            "day_of_week": day_of_week(ts),
            "is_weekend": is_weekend(ts),
            "weekend_hour_interaction": weekend_hour(ts),
            "log_trip_distance": log_distance(distance),
        }
    )
