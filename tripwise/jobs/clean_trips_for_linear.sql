-- Filtered trips passing the least-squares rules.
SELECT * FROM filtered_trips
WHERE trip_time_in_secs > 30 AND trip_time_in_secs < 3000
  AND trip_distance > 0 AND trip_distance < 50
