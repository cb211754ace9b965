-- Pickup weekday, 1 = Sunday (DuckDB counts Sunday as 0).
SELECT id, CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week
FROM filtered_trips
