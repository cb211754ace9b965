-- Pickup minute of the hour per filtered trip.
SELECT id, CAST(minute(pickup_datetime) AS INTEGER) AS pickup_minute
FROM filtered_trips
