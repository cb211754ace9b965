-- Pickup hour on weekends, 0 on weekdays, null for a null pickup.
SELECT id,
       CAST(hour(pickup_datetime) * CASE WHEN dayofweek(pickup_datetime) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER)
         AS weekend_hour_interaction
FROM filtered_trips
