-- Every calendar and distance feature per filtered trip.
SELECT id,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(minute(pickup_datetime) AS INTEGER) AS pickup_minute,
       CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN dayofweek(pickup_datetime) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(hour(pickup_datetime) * CASE WHEN dayofweek(pickup_datetime) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER)
         AS weekend_hour_interaction,
       CASE WHEN trip_distance IS NULL OR trip_distance <= -1 THEN NULL ELSE ln(trip_distance + 1) END AS log_trip_distance
FROM filtered_trips
