-- Each trip's last version, with the number of other trips of its taxi that overlap it.
WITH marked AS (
    SELECT *, row_number() OVER (
        PARTITION BY trip_id, medallion, hack_license, vendor_id, rate_code, store_and_fwd_flag,
            pickup_datetime, dropoff_datetime, passenger_count, trip_time_in_secs, trip_distance,
            pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
        ORDER BY delivery_no
    ) AS copy
    FROM trip_deliveries
), latest AS (
    SELECT * FROM marked WHERE copy = 1 QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY delivery_no DESC) = 1
), timed AS (
    SELECT trip_id, medallion,
           CASE WHEN regexp_full_match(trim(pickup_datetime), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN TRY_CAST(replace(trim(pickup_datetime), 'T', ' ') AS TIMESTAMP) END AS begun,
           CASE WHEN regexp_full_match(trim(dropoff_datetime), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN TRY_CAST(replace(trim(dropoff_datetime), 'T', ' ') AS TIMESTAMP) END AS ended
    FROM latest
), fit AS (
    SELECT * FROM timed WHERE medallion IS NOT NULL AND ended > begun
), counted AS (
    SELECT a.trip_id, count(b.trip_id) AS clashes
    FROM fit a LEFT JOIN fit b
      ON a.medallion = b.medallion AND a.trip_id <> b.trip_id AND a.begun < b.ended AND b.begun < a.ended
    GROUP BY a.trip_id
)
SELECT trip_id, clashes FROM latest LEFT JOIN counted USING (trip_id)
