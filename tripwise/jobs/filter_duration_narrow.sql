-- Raw records with 30 < duration < 3000.
SELECT * FROM trip_records WHERE trip_time_in_secs > 30 AND trip_time_in_secs < 3000
