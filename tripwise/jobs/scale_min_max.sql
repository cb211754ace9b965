-- The tuned model's features rescaled into [0, 1] by their minimum and maximum over the cleaned rows.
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
), s AS (
  SELECT min(f1) AS lo1, max(f1) AS hi1, min(f2) AS lo2, max(f2) AS hi2, min(f3) AS lo3, max(f3) AS hi3, min(f4) AS lo4, max(f4) AS hi4, min(f5) AS lo5, max(f5) AS hi5, min(f6) AS lo6, max(f6) AS hi6, min(f7) AS lo7, max(f7) AS hi7 FROM r
)
SELECT id, [CASE WHEN hi1 - lo1 <> 0 THEN (f1 - lo1) * (1.0 / (hi1 - lo1)) ELSE 0.5 END, CASE WHEN hi2 - lo2 <> 0 THEN (f2 - lo2) * (1.0 / (hi2 - lo2)) ELSE 0.5 END, CASE WHEN hi3 - lo3 <> 0 THEN (f3 - lo3) * (1.0 / (hi3 - lo3)) ELSE 0.5 END, CASE WHEN hi4 - lo4 <> 0 THEN (f4 - lo4) * (1.0 / (hi4 - lo4)) ELSE 0.5 END, CASE WHEN hi5 - lo5 <> 0 THEN (f5 - lo5) * (1.0 / (hi5 - lo5)) ELSE 0.5 END, CASE WHEN hi6 - lo6 <> 0 THEN (f6 - lo6) * (1.0 / (hi6 - lo6)) ELSE 0.5 END, CASE WHEN hi7 - lo7 <> 0 THEN (f7 - lo7) * (1.0 / (hi7 - lo7)) ELSE 0.5 END] AS scaled
FROM r, s
