-- Raw records without the unused columns and with no null or NaN left.
SELECT trip_id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_time_in_secs, trip_distance, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
FROM trip_records
WHERE trip_id IS NOT NULL
  AND vendor_id IS NOT NULL
  AND pickup_datetime IS NOT NULL
  AND dropoff_datetime IS NOT NULL
  AND passenger_count IS NOT NULL
  AND trip_time_in_secs IS NOT NULL
  AND trip_distance IS NOT NULL
  AND pickup_longitude IS NOT NULL
  AND pickup_latitude IS NOT NULL
  AND dropoff_longitude IS NOT NULL
  AND dropoff_latitude IS NOT NULL
  AND NOT isnan(trip_distance)
  AND NOT isnan(pickup_longitude)
  AND NOT isnan(pickup_latitude)
  AND NOT isnan(dropoff_longitude)
  AND NOT isnan(dropoff_latitude)
