-- Rows each cleaning rule keeps and removes when applied alone to raw records.
WITH c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE trip_id IS NOT NULL AND vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND passenger_count IS NOT NULL AND trip_time_in_secs IS NOT NULL AND trip_distance IS NOT NULL AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL AND NOT isnan(trip_distance) AND NOT isnan(pickup_longitude) AND NOT isnan(pickup_latitude) AND NOT isnan(dropoff_longitude) AND NOT isnan(dropoff_latitude)) AS k0,
         count(*) FILTER (WHERE passenger_count <> 0) AS k1,
         count(*) FILTER (WHERE trip_distance <> 0) AS k2,
         count(*) FILTER (WHERE trip_time_in_secs > 60 AND trip_time_in_secs <= 7200) AS k3,
         count(*) FILTER (WHERE trip_time_in_secs > 30 AND trip_time_in_secs < 3000) AS k4,
         count(*) FILTER (WHERE passenger_count > 0 AND passenger_count <= 6) AS k5,
         count(*) FILTER (WHERE trip_distance > 0 AND trip_distance < 50) AS k6,
         count(*) FILTER (WHERE pickup_latitude BETWEEN 40.4774 AND 40.9176 AND pickup_longitude BETWEEN -74.2591 AND -73.7004 AND dropoff_latitude BETWEEN 40.4774 AND 40.9176 AND dropoff_longitude BETWEEN -74.2591 AND -73.7004) AS k7
  FROM trip_records
), d AS (
  SELECT count(*) AS kept FROM (SELECT DISTINCT * FROM trip_records)
), r(rule, position, kept, total) AS (
  SELECT 'drop_null_rows', 0, k0, total FROM c
  UNION ALL SELECT 'filter_nonzero_passengers', 1, k1, total FROM c
  UNION ALL SELECT 'filter_nonzero_distance', 2, k2, total FROM c
  UNION ALL SELECT 'filter_duration_wide', 3, k3, total FROM c
  UNION ALL SELECT 'filter_duration_narrow', 4, k4, total FROM c
  UNION ALL SELECT 'filter_passenger_range', 5, k5, total FROM c
  UNION ALL SELECT 'filter_distance_range', 6, k6, total FROM c
  UNION ALL SELECT 'filter_bounding_box', 7, k7, total FROM c
  UNION ALL SELECT 'drop_duplicate_rows', 8, d.kept, c.total FROM d, c
)
SELECT rule, CAST(kept AS BIGINT) AS kept, CAST(total - kept AS BIGINT) AS removed
FROM r ORDER BY position
