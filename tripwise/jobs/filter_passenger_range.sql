-- Raw records with 0 < passengers <= 6.
SELECT * FROM trip_records WHERE passenger_count > 0 AND passenger_count <= 6
