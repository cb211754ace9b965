-- Raw records with a passenger count other than 0.
SELECT * FROM trip_records WHERE passenger_count <> 0
