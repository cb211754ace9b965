-- Kolmogorov-Smirnov distance between training trips and pending requests, per feature.
WITH train AS (
  SELECT * FROM filtered_trips
  WHERE trip_time_in_secs > 30 AND trip_time_in_secs < 3000
    AND trip_distance > 0 AND trip_distance < 50
    AND passenger_count IS NOT NULL AND pickup_datetime IS NOT NULL
    AND NOT isnan(pickup_longitude) AND NOT isnan(pickup_latitude)
    AND NOT isnan(dropoff_longitude) AND NOT isnan(dropoff_latitude)
    AND CAST('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 80
), both_tables AS (
  SELECT 0 AS pending, * FROM train UNION ALL BY NAME SELECT 1 AS pending, * FROM pending_trips
), wide AS (
  SELECT pending,
         [passenger_count::DOUBLE, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, trip_distance,
          month(pickup_datetime)::DOUBLE, hour(pickup_datetime)::DOUBLE, minute(pickup_datetime)::DOUBLE,
          dayofweek(pickup_datetime)::DOUBLE + 1] AS v
  FROM both_tables
), names AS (
  SELECT unnest(range(1, 11)) AS i,
         unnest(['passenger_count', 'pickup_longitude', 'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude',
                 'trip_distance', 'pickup_month', 'pickup_hour', 'pickup_minute', 'day_of_week']) AS feature
), long AS (
  SELECT feature, pending, CASE WHEN NOT isnan(v[i]) THEN v[i] END AS x FROM names, wide
), sizes AS (
  SELECT feature,
         count(x) FILTER (WHERE pending = 0) AS n_train,
         count(x) FILTER (WHERE pending = 1) AS n_pending,
         count(*) FILTER (WHERE pending = 1 AND x IS NULL) AS n_missing
  FROM names LEFT JOIN long USING (feature) GROUP BY feature
), upto AS (
  SELECT feature,
         sum(1 - pending) OVER (PARTITION BY feature ORDER BY x) AS t,
         sum(pending) OVER (PARTITION BY feature ORDER BY x) AS p
  FROM long WHERE x IS NOT NULL
)
SELECT feature, n_train, n_pending, n_missing, max(abs(t / nullif(n_train, 0) - p / nullif(n_pending, 0))) AS drift
FROM sizes LEFT JOIN upto USING (feature) GROUP BY ALL
