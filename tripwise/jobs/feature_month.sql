-- Pickup month per filtered trip.
SELECT id, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month
FROM filtered_trips
