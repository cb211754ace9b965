"""Column expressions: time parsing and calendar and distance features."""

from tripwise.functions.features import (
    CALENDAR_FEATURES,
    WEEKDAY_NAMES,
    day_of_week,
    is_weekend,
    log_distance,
    pickup_hour,
    pickup_minute,
    pickup_month,
    weekday_indicators,
    weekend_hour,
)
from tripwise.functions.time import local_time

__all__ = [
    "CALENDAR_FEATURES",
    "WEEKDAY_NAMES",
    "day_of_week",
    "is_weekend",
    "local_time",
    "log_distance",
    "pickup_hour",
    "pickup_minute",
    "pickup_month",
    "weekday_indicators",
    "weekend_hour",
]
