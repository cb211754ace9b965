SELECT CAST(floor(pickup_latitude * 100) AS INTEGER) AS pickup_lat,
       CAST(floor(pickup_longitude * 100) AS INTEGER) AS pickup_lon,
       CAST(floor(dropoff_latitude * 100) AS INTEGER) AS dropoff_lat,
       CAST(floor(dropoff_longitude * 100) AS INTEGER) AS dropoff_lon,
       count(*) AS trips,
       median(CAST(trip_time_in_secs AS DOUBLE)) AS median_secs
FROM filtered_trips
WHERE trip_time_in_secs > 60 AND trip_time_in_secs <= 7200
  AND passenger_count > 0 AND passenger_count <= 6
  AND pickup_latitude BETWEEN 40.4774 AND 40.9176 AND dropoff_latitude BETWEEN 40.4774 AND 40.9176
  AND pickup_longitude BETWEEN -74.2591 AND -73.7004 AND dropoff_longitude BETWEEN -74.2591 AND -73.7004
GROUP BY ALL
