-- First failing boosted-tree cleaning rule per raw record, null when all pass.
SELECT trip_id,
       CASE WHEN NOT coalesce(trip_time_in_secs > 60 AND trip_time_in_secs <= 7200, false) THEN 'duration'
            WHEN NOT coalesce(passenger_count > 0 AND passenger_count <= 6, false) THEN 'passengers'
            WHEN NOT coalesce(pickup_latitude BETWEEN 40.4774 AND 40.9176 AND pickup_longitude BETWEEN -74.2591 AND -73.7004 AND dropoff_latitude BETWEEN 40.4774 AND 40.9176 AND dropoff_longitude BETWEEN -74.2591 AND -73.7004, false) THEN 'bounding_box'
       END AS reason
FROM trip_records
