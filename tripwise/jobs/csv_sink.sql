-- The filtered trips, exactly as written to CSV and read back.
SELECT * FROM filtered_trips
