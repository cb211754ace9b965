-- First five raw records by trip_id, then every other column, nulls first.
SELECT * FROM trip_records
ORDER BY trip_id ASC NULLS FIRST, medallion ASC NULLS FIRST, hack_license ASC NULLS FIRST, vendor_id ASC NULLS FIRST, rate_code ASC NULLS FIRST, store_and_fwd_flag ASC NULLS FIRST, pickup_datetime ASC NULLS FIRST, dropoff_datetime ASC NULLS FIRST, passenger_count ASC NULLS FIRST, trip_time_in_secs ASC NULLS FIRST, trip_distance ASC NULLS FIRST, pickup_longitude ASC NULLS FIRST, pickup_latitude ASC NULLS FIRST, dropoff_longitude ASC NULLS FIRST, dropoff_latitude ASC NULLS FIRST
LIMIT 5
