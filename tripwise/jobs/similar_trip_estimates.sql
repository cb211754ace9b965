-- Each pending request with the durations of the ten past trips nearest to it, at the same hour and kind of day.
WITH past AS (
    SELECT id, trip_time_in_secs AS secs, hour(pickup_datetime) AS h, dayofweek(pickup_datetime) IN (0, 6) AS weekend,
           round(pickup_latitude * 1e6)::BIGINT AS a, round(pickup_longitude * 1e6)::BIGINT AS b,
           round(dropoff_latitude * 1e6)::BIGINT AS c, round(dropoff_longitude * 1e6)::BIGINT AS d
    FROM filtered_trips
    WHERE trip_time_in_secs > 60 AND trip_time_in_secs <= 7200 AND passenger_count > 0 AND passenger_count <= 6
      AND pickup_latitude BETWEEN 40.4774 AND 40.9176 AND pickup_longitude BETWEEN -74.2591 AND -73.7004
      AND dropoff_latitude BETWEEN 40.4774 AND 40.9176 AND dropoff_longitude BETWEEN -74.2591 AND -73.7004
), requests AS (
    SELECT *, row_number() OVER () AS row_no FROM pending_trips
), asked AS (
    SELECT row_no, hour(pickup_datetime) AS h, dayofweek(pickup_datetime) IN (0, 6) AS weekend,
           round(pickup_latitude * 1e6)::BIGINT AS a, round(pickup_longitude * 1e6)::BIGINT AS b,
           round(dropoff_latitude * 1e6)::BIGINT AS c, round(dropoff_longitude * 1e6)::BIGINT AS d
    FROM requests
    WHERE pickup_latitude BETWEEN 40.4774 AND 40.9176 AND pickup_longitude BETWEEN -74.2591 AND -73.7004
      AND dropoff_latitude BETWEEN 40.4774 AND 40.9176 AND dropoff_longitude BETWEEN -74.2591 AND -73.7004
), ranked AS (
    SELECT row_no, secs, row_number() OVER (
        PARTITION BY row_no
        ORDER BY 16 * ((p.a - q.a) ** 2 + (p.c - q.c) ** 2) + 9 * ((p.b - q.b) ** 2 + (p.d - q.d) ** 2), id
    ) AS place
    FROM asked q JOIN past p USING (h, weekend)
), chosen AS (
    SELECT row_no, count(*) AS n, median(secs)::DOUBLE AS mid, min(secs) AS low, max(secs) AS high
    FROM ranked WHERE place <= 10 GROUP BY row_no
)
SELECT request_id, received_at, coalesce(n, 0) AS similar_trips, mid AS median_secs, low AS shortest_secs, high AS longest_secs
FROM requests LEFT JOIN chosen USING (row_no)
