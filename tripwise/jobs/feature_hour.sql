-- Pickup hour of day per filtered trip.
SELECT id, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour
FROM filtered_trips
