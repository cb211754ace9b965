-- Raw records without the identifying and unused columns.
SELECT trip_id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_time_in_secs, trip_distance, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
FROM trip_records
