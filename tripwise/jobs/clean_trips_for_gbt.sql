-- Filtered trips passing the boosted-tree rules.
SELECT * FROM filtered_trips
WHERE trip_time_in_secs > 60 AND trip_time_in_secs <= 7200
  AND passenger_count > 0 AND passenger_count <= 6
  AND pickup_latitude BETWEEN 40.4774 AND 40.9176
  AND pickup_longitude BETWEEN -74.2591 AND -73.7004
  AND dropoff_latitude BETWEEN 40.4774 AND 40.9176
  AND dropoff_longitude BETWEEN -74.2591 AND -73.7004
