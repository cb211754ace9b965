-- One row per distinct raw record.
SELECT DISTINCT * FROM trip_records
