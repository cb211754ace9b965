-- The latest version of each pending trip request (largest received_at; ties
-- go to the largest remaining columns, in table order, nulls lowest).
SELECT request_id, received_at, vendor_id, pickup_datetime, passenger_count, trip_distance,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
FROM (
  SELECT *,
         row_number() OVER (
           PARTITION BY request_id
           ORDER BY received_at DESC NULLS LAST, vendor_id DESC NULLS LAST, pickup_datetime DESC NULLS LAST,
                    passenger_count DESC NULLS LAST, trip_distance DESC NULLS LAST,
                    pickup_longitude DESC NULLS LAST, pickup_latitude DESC NULLS LAST,
                    dropoff_longitude DESC NULLS LAST, dropoff_latitude DESC NULLS LAST
         ) AS rn
  FROM pending_trips
)
WHERE rn = 1
