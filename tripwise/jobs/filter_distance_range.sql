-- Raw records with 0 < distance < 50.
SELECT * FROM trip_records WHERE trip_distance > 0 AND trip_distance < 50
