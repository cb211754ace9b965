-- ln(distance + 1); null at or below -1, NaN for NaN.
SELECT id, CASE WHEN trip_distance IS NULL OR trip_distance <= -1 THEN NULL ELSE ln(trip_distance + 1) END AS log_trip_distance
FROM filtered_trips
