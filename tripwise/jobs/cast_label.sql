-- The duration label as a 32-bit float.
SELECT id, CAST(trip_time_in_secs AS FLOAT) AS label
FROM filtered_trips
