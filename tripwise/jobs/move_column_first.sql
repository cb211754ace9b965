-- Raw records with dropoff_latitude moved to the front.
SELECT dropoff_latitude, trip_id, medallion, hack_license, vendor_id, rate_code, store_and_fwd_flag, pickup_datetime, dropoff_datetime, passenger_count, trip_time_in_secs, trip_distance, pickup_longitude, pickup_latitude, dropoff_longitude
FROM trip_records
