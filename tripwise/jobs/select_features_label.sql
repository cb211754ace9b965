-- The tuned model's features as an array and the label, for complete rows.
WITH r AS (
  SELECT CAST(trip_time_in_secs AS DOUBLE) AS label, trip_distance AS f1, pickup_longitude AS f2, pickup_latitude AS f3,
         dropoff_longitude AS f4, dropoff_latitude AS f5, CAST(passenger_count AS DOUBLE) AS f6,
         CAST(hour(pickup_datetime) * CASE WHEN dayofweek(pickup_datetime) IN (0, 6) THEN 1 ELSE 0 END AS DOUBLE) AS f7
  FROM filtered_trips
  WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance) AND pickup_datetime IS NOT NULL
    AND pickup_longitude IS NOT NULL AND NOT isnan(pickup_longitude)
    AND pickup_latitude IS NOT NULL AND NOT isnan(pickup_latitude)
    AND dropoff_longitude IS NOT NULL AND NOT isnan(dropoff_longitude)
    AND dropoff_latitude IS NOT NULL AND NOT isnan(dropoff_latitude)
    AND trip_time_in_secs IS NOT NULL
)
SELECT [f1, f2, f3, f4, f5, f6, f7] AS features, label FROM r
