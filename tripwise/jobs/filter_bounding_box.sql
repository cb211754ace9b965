-- Raw records whose pickup and dropoff both lie in the city box, bounds included.
SELECT * FROM trip_records
WHERE pickup_latitude BETWEEN 40.4774 AND 40.9176
  AND pickup_longitude BETWEEN -74.2591 AND -73.7004
  AND dropoff_latitude BETWEEN 40.4774 AND 40.9176
  AND dropoff_longitude BETWEEN -74.2591 AND -73.7004
