-- Raw records with a distance other than 0 (NaN and negatives pass).
SELECT * FROM trip_records WHERE trip_distance <> 0
