-- 1 on Saturday or Sunday, else 0 (also for a null pickup).
SELECT id, CAST(CASE WHEN dayofweek(pickup_datetime) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM filtered_trips
