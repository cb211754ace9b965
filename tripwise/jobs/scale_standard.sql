-- The linear model's sixteen features divided by their sample standard deviations.
WITH r AS (
  SELECT id, CAST(passenger_count AS DOUBLE) AS f1,
         pickup_longitude AS f2,
         pickup_latitude AS f3,
         dropoff_longitude AS f4,
         dropoff_latitude AS f5,
         ln(trip_distance + 1) AS f6,
         CAST(month(pickup_datetime) AS DOUBLE) AS f7,
         CAST(hour(pickup_datetime) AS DOUBLE) AS f8,
         CAST(minute(pickup_datetime) AS DOUBLE) AS f9,
         CAST(dayofweek(pickup_datetime) = 5 AS DOUBLE) AS f10,
         CAST(dayofweek(pickup_datetime) = 1 AS DOUBLE) AS f11,
         CAST(dayofweek(pickup_datetime) = 6 AS DOUBLE) AS f12,
         CAST(dayofweek(pickup_datetime) = 0 AS DOUBLE) AS f13,
         CAST(dayofweek(pickup_datetime) = 4 AS DOUBLE) AS f14,
         CAST(dayofweek(pickup_datetime) = 2 AS DOUBLE) AS f15,
         CAST(dayofweek(pickup_datetime) = 3 AS DOUBLE) AS f16
  FROM filtered_trips
  WHERE trip_time_in_secs > 30 AND trip_time_in_secs < 3000
    AND trip_distance > 0 AND trip_distance < 50
    AND passenger_count IS NOT NULL AND pickup_datetime IS NOT NULL
    AND pickup_longitude IS NOT NULL AND NOT isnan(pickup_longitude)
    AND pickup_latitude IS NOT NULL AND NOT isnan(pickup_latitude)
    AND dropoff_longitude IS NOT NULL AND NOT isnan(dropoff_longitude)
    AND dropoff_latitude IS NOT NULL AND NOT isnan(dropoff_latitude)
), s AS (
  SELECT stddev_samp(f1) AS s1, stddev_samp(f2) AS s2, stddev_samp(f3) AS s3, stddev_samp(f4) AS s4, stddev_samp(f5) AS s5, stddev_samp(f6) AS s6, stddev_samp(f7) AS s7, stddev_samp(f8) AS s8, stddev_samp(f9) AS s9, stddev_samp(f10) AS s10, stddev_samp(f11) AS s11, stddev_samp(f12) AS s12, stddev_samp(f13) AS s13, stddev_samp(f14) AS s14, stddev_samp(f15) AS s15, stddev_samp(f16) AS s16 FROM r
)
SELECT id, [CASE WHEN coalesce(s1, 0) = 0 THEN 0.0 ELSE f1 * (1.0 / s1) END, CASE WHEN coalesce(s2, 0) = 0 THEN 0.0 ELSE f2 * (1.0 / s2) END, CASE WHEN coalesce(s3, 0) = 0 THEN 0.0 ELSE f3 * (1.0 / s3) END, CASE WHEN coalesce(s4, 0) = 0 THEN 0.0 ELSE f4 * (1.0 / s4) END, CASE WHEN coalesce(s5, 0) = 0 THEN 0.0 ELSE f5 * (1.0 / s5) END, CASE WHEN coalesce(s6, 0) = 0 THEN 0.0 ELSE f6 * (1.0 / s6) END, CASE WHEN coalesce(s7, 0) = 0 THEN 0.0 ELSE f7 * (1.0 / s7) END, CASE WHEN coalesce(s8, 0) = 0 THEN 0.0 ELSE f8 * (1.0 / s8) END, CASE WHEN coalesce(s9, 0) = 0 THEN 0.0 ELSE f9 * (1.0 / s9) END, CASE WHEN coalesce(s10, 0) = 0 THEN 0.0 ELSE f10 * (1.0 / s10) END, CASE WHEN coalesce(s11, 0) = 0 THEN 0.0 ELSE f11 * (1.0 / s11) END, CASE WHEN coalesce(s12, 0) = 0 THEN 0.0 ELSE f12 * (1.0 / s12) END, CASE WHEN coalesce(s13, 0) = 0 THEN 0.0 ELSE f13 * (1.0 / s13) END, CASE WHEN coalesce(s14, 0) = 0 THEN 0.0 ELSE f14 * (1.0 / s14) END, CASE WHEN coalesce(s15, 0) = 0 THEN 0.0 ELSE f15 * (1.0 / s15) END, CASE WHEN coalesce(s16, 0) = 0 THEN 0.0 ELSE f16 * (1.0 / s16) END] AS scaled
FROM r, s
