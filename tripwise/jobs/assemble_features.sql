-- The nine baseline features of each complete filtered trip as an ordered array.
SELECT id,
       [trip_distance, CAST(passenger_count AS DOUBLE), pickup_longitude, pickup_latitude,
        dropoff_longitude, dropoff_latitude, CAST(hour(pickup_datetime) AS DOUBLE),
        CAST(dayofweek(pickup_datetime) + 1 AS DOUBLE),
        CAST(CASE WHEN dayofweek(pickup_datetime) IN (0, 6) THEN 1 ELSE 0 END AS DOUBLE)] AS features
FROM filtered_trips
WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance)
  AND passenger_count IS NOT NULL
  AND pickup_longitude IS NOT NULL AND NOT isnan(pickup_longitude)
  AND pickup_latitude IS NOT NULL AND NOT isnan(pickup_latitude)
  AND dropoff_longitude IS NOT NULL AND NOT isnan(dropoff_longitude)
  AND dropoff_latitude IS NOT NULL AND NOT isnan(dropoff_latitude)
  AND pickup_datetime IS NOT NULL
