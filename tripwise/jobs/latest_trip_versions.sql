WITH marked AS (
    SELECT *, row_number() OVER (
        PARTITION BY trip_id, medallion, hack_license, vendor_id, rate_code, store_and_fwd_flag,
            pickup_datetime, dropoff_datetime, passenger_count, trip_time_in_secs, trip_distance,
            pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
        ORDER BY delivery_no
    ) AS copy
    FROM trip_deliveries
)
SELECT * EXCLUDE (copy) FROM marked WHERE copy = 1
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY delivery_no DESC) = 1
