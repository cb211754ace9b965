-- Nulls, NaN and blank texts per column of the raw records.
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, CAST(nan_count AS BIGINT) AS nan_count,
       CAST(blank_count AS BIGINT) AS blank_count
FROM (
  SELECT 'trip_id' AS column_name, count(*) FILTER (WHERE trip_id IS NULL) AS null_count, 0 AS nan_count, 0 AS blank_count FROM trip_records
  UNION ALL SELECT 'medallion' AS column_name, count(*) FILTER (WHERE medallion IS NULL) AS null_count, 0 AS nan_count, count(*) FILTER (WHERE trim(medallion) = '') AS blank_count FROM trip_records
  UNION ALL SELECT 'hack_license' AS column_name, count(*) FILTER (WHERE hack_license IS NULL) AS null_count, 0 AS nan_count, count(*) FILTER (WHERE trim(hack_license) = '') AS blank_count FROM trip_records
  UNION ALL SELECT 'vendor_id' AS column_name, count(*) FILTER (WHERE vendor_id IS NULL) AS null_count, 0 AS nan_count, count(*) FILTER (WHERE trim(vendor_id) = '') AS blank_count FROM trip_records
  UNION ALL SELECT 'rate_code' AS column_name, count(*) FILTER (WHERE rate_code IS NULL) AS null_count, 0 AS nan_count, count(*) FILTER (WHERE trim(rate_code) = '') AS blank_count FROM trip_records
  UNION ALL SELECT 'store_and_fwd_flag' AS column_name, count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS null_count, 0 AS nan_count, count(*) FILTER (WHERE trim(store_and_fwd_flag) = '') AS blank_count FROM trip_records
  UNION ALL SELECT 'pickup_datetime' AS column_name, count(*) FILTER (WHERE pickup_datetime IS NULL) AS null_count, 0 AS nan_count, count(*) FILTER (WHERE trim(pickup_datetime) = '') AS blank_count FROM trip_records
  UNION ALL SELECT 'dropoff_datetime' AS column_name, count(*) FILTER (WHERE dropoff_datetime IS NULL) AS null_count, 0 AS nan_count, count(*) FILTER (WHERE trim(dropoff_datetime) = '') AS blank_count FROM trip_records
  UNION ALL SELECT 'passenger_count' AS column_name, count(*) FILTER (WHERE passenger_count IS NULL) AS null_count, 0 AS nan_count, 0 AS blank_count FROM trip_records
  UNION ALL SELECT 'trip_time_in_secs' AS column_name, count(*) FILTER (WHERE trip_time_in_secs IS NULL) AS null_count, 0 AS nan_count, 0 AS blank_count FROM trip_records
  UNION ALL SELECT 'trip_distance' AS column_name, count(*) FILTER (WHERE trip_distance IS NULL) AS null_count, count(*) FILTER (WHERE isnan(trip_distance)) AS nan_count, 0 AS blank_count FROM trip_records
  UNION ALL SELECT 'pickup_longitude' AS column_name, count(*) FILTER (WHERE pickup_longitude IS NULL) AS null_count, count(*) FILTER (WHERE isnan(pickup_longitude)) AS nan_count, 0 AS blank_count FROM trip_records
  UNION ALL SELECT 'pickup_latitude' AS column_name, count(*) FILTER (WHERE pickup_latitude IS NULL) AS null_count, count(*) FILTER (WHERE isnan(pickup_latitude)) AS nan_count, 0 AS blank_count FROM trip_records
  UNION ALL SELECT 'dropoff_longitude' AS column_name, count(*) FILTER (WHERE dropoff_longitude IS NULL) AS null_count, count(*) FILTER (WHERE isnan(dropoff_longitude)) AS nan_count, 0 AS blank_count FROM trip_records
  UNION ALL SELECT 'dropoff_latitude' AS column_name, count(*) FILTER (WHERE dropoff_latitude IS NULL) AS null_count, count(*) FILTER (WHERE isnan(dropoff_latitude)) AS nan_count, 0 AS blank_count FROM trip_records
)
