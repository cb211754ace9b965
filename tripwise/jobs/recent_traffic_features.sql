-- Count and pace of the trips that ended in the hour before each pickup.
WITH ended AS (
  SELECT dropoff_datetime AS end_time, trip_time_in_secs AS secs, trip_distance AS miles
  FROM filtered_trips
  WHERE trip_time_in_secs > 30 AND trip_time_in_secs < 3000
    AND trip_distance > 0 AND trip_distance < 50 AND dropoff_datetime >= pickup_datetime
), moments AS (
  SELECT pickup_datetime, count(*) AS recent_trips, sum(secs) / sum(miles) AS recent_pace
  FROM (SELECT DISTINCT pickup_datetime FROM filtered_trips)
  JOIN ended ON end_time >= pickup_datetime - INTERVAL 60 MINUTE AND end_time < pickup_datetime
  GROUP BY pickup_datetime
)
SELECT id, coalesce(recent_trips, 0) AS recent_trips, recent_pace
FROM filtered_trips LEFT JOIN moments USING (pickup_datetime)
