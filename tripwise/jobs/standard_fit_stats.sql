-- Sample standard deviation of each linear-model feature over the cleaned rows.
WITH r AS (
  SELECT CAST(passenger_count AS DOUBLE) AS f1,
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
)
SELECT 'passenger_count' AS feature, CAST(1 AS INTEGER) AS position, coalesce(stddev_samp(f1), 0) AS std FROM r
UNION ALL
SELECT 'pickup_longitude' AS feature, CAST(2 AS INTEGER) AS position, coalesce(stddev_samp(f2), 0) AS std FROM r
UNION ALL
SELECT 'pickup_latitude' AS feature, CAST(3 AS INTEGER) AS position, coalesce(stddev_samp(f3), 0) AS std FROM r
UNION ALL
SELECT 'dropoff_longitude' AS feature, CAST(4 AS INTEGER) AS position, coalesce(stddev_samp(f4), 0) AS std FROM r
UNION ALL
SELECT 'dropoff_latitude' AS feature, CAST(5 AS INTEGER) AS position, coalesce(stddev_samp(f5), 0) AS std FROM r
UNION ALL
SELECT 'log_trip_distance' AS feature, CAST(6 AS INTEGER) AS position, coalesce(stddev_samp(f6), 0) AS std FROM r
UNION ALL
SELECT 'pickup_month' AS feature, CAST(7 AS INTEGER) AS position, coalesce(stddev_samp(f7), 0) AS std FROM r
UNION ALL
SELECT 'pickup_hour' AS feature, CAST(8 AS INTEGER) AS position, coalesce(stddev_samp(f8), 0) AS std FROM r
UNION ALL
SELECT 'pickup_minute' AS feature, CAST(9 AS INTEGER) AS position, coalesce(stddev_samp(f9), 0) AS std FROM r
UNION ALL
SELECT 'Day_Friday' AS feature, CAST(10 AS INTEGER) AS position, coalesce(stddev_samp(f10), 0) AS std FROM r
UNION ALL
SELECT 'Day_Monday' AS feature, CAST(11 AS INTEGER) AS position, coalesce(stddev_samp(f11), 0) AS std FROM r
UNION ALL
SELECT 'Day_Saturday' AS feature, CAST(12 AS INTEGER) AS position, coalesce(stddev_samp(f12), 0) AS std FROM r
UNION ALL
SELECT 'Day_Sunday' AS feature, CAST(13 AS INTEGER) AS position, coalesce(stddev_samp(f13), 0) AS std FROM r
UNION ALL
SELECT 'Day_Thursday' AS feature, CAST(14 AS INTEGER) AS position, coalesce(stddev_samp(f14), 0) AS std FROM r
UNION ALL
SELECT 'Day_Tuesday' AS feature, CAST(15 AS INTEGER) AS position, coalesce(stddev_samp(f15), 0) AS std FROM r
UNION ALL
SELECT 'Day_Wednesday' AS feature, CAST(16 AS INTEGER) AS position, coalesce(stddev_samp(f16), 0) AS std FROM r
