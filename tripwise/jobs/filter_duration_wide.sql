-- Raw records with 60 < duration <= 7200.
SELECT * FROM trip_records WHERE trip_time_in_secs > 60 AND trip_time_in_secs <= 7200
