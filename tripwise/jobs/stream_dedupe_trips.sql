-- One row per distinct raw record once the whole table has streamed in.
SELECT DISTINCT * FROM trip_records
