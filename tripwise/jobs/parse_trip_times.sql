-- Time texts parsed as local date-times; unreadable texts give null.
SELECT trip_id,
       pickup_datetime,
       CASE WHEN regexp_full_match(trim(pickup_datetime), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
            THEN TRY_CAST(replace(trim(pickup_datetime), 'T', ' ') AS TIMESTAMP) END AS pickup_time,
       dropoff_datetime,
       CASE WHEN regexp_full_match(trim(dropoff_datetime), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
            THEN TRY_CAST(replace(trim(dropoff_datetime), 'T', ' ') AS TIMESTAMP) END AS dropoff_time
FROM trip_records
