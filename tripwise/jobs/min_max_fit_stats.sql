-- Minimum and maximum of each tuned-model feature over the cleaned rows.
WITH r AS (
  SELECT id, trip_distance AS f1, pickup_longitude AS f2, pickup_latitude AS f3,
         dropoff_longitude AS f4, dropoff_latitude AS f5, CAST(passenger_count AS DOUBLE) AS f6,
         CAST(hour(pickup_datetime) * CASE WHEN dayofweek(pickup_datetime) IN (0, 6) THEN 1 ELSE 0 END AS DOUBLE) AS f7
  FROM filtered_trips
  WHERE trip_time_in_secs > 60 AND trip_time_in_secs <= 7200
    AND passenger_count > 0 AND passenger_count <= 6
    AND pickup_latitude BETWEEN 40.4774 AND 40.9176
    AND pickup_longitude BETWEEN -74.2591 AND -73.7004
    AND dropoff_latitude BETWEEN 40.4774 AND 40.9176
    AND dropoff_longitude BETWEEN -74.2591 AND -73.7004
    AND trip_distance IS NOT NULL AND NOT isnan(trip_distance) AND pickup_datetime IS NOT NULL
)
SELECT 'trip_distance' AS feature, CAST(1 AS INTEGER) AS position, min(f1) AS min, max(f1) AS max FROM r
UNION ALL
SELECT 'pickup_longitude' AS feature, CAST(2 AS INTEGER) AS position, min(f2) AS min, max(f2) AS max FROM r
UNION ALL
SELECT 'pickup_latitude' AS feature, CAST(3 AS INTEGER) AS position, min(f3) AS min, max(f3) AS max FROM r
UNION ALL
SELECT 'dropoff_longitude' AS feature, CAST(4 AS INTEGER) AS position, min(f4) AS min, max(f4) AS max FROM r
UNION ALL
SELECT 'dropoff_latitude' AS feature, CAST(5 AS INTEGER) AS position, min(f5) AS min, max(f5) AS max FROM r
UNION ALL
SELECT 'passenger_count' AS feature, CAST(6 AS INTEGER) AS position, min(f6) AS min, max(f6) AS max FROM r
UNION ALL
SELECT 'weekend_hour_interaction' AS feature, CAST(7 AS INTEGER) AS position, min(f7) AS min, max(f7) AS max FROM r
