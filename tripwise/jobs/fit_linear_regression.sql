-- Least-squares intercept and coefficients in the features' own units.
WITH RECURSIVE rows AS (
  SELECT id, CAST(trip_time_in_secs AS DOUBLE) AS y,
         [CAST(passenger_count AS DOUBLE), pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, ln(trip_distance + 1), CAST(month(pickup_datetime) AS DOUBLE), CAST(hour(pickup_datetime) AS DOUBLE), CAST(minute(pickup_datetime) AS DOUBLE), CAST(dayofweek(pickup_datetime) = 1 AS DOUBLE), CAST(dayofweek(pickup_datetime) = 2 AS DOUBLE), CAST(dayofweek(pickup_datetime) = 3 AS DOUBLE), CAST(dayofweek(pickup_datetime) = 4 AS DOUBLE), CAST(dayofweek(pickup_datetime) = 5 AS DOUBLE), CAST(dayofweek(pickup_datetime) = 6 AS DOUBLE)] AS x,
         CAST('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 100 >= 80 AS is_test
  FROM filtered_trips
  WHERE trip_time_in_secs > 30 AND trip_time_in_secs < 3000
    AND trip_distance > 0 AND trip_distance < 50
    AND passenger_count IS NOT NULL AND pickup_datetime IS NOT NULL
    AND pickup_longitude IS NOT NULL AND NOT isnan(pickup_longitude)
    AND pickup_latitude IS NOT NULL AND NOT isnan(pickup_latitude)
    AND dropoff_longitude IS NOT NULL AND NOT isnan(dropoff_longitude)
    AND dropoff_latitude IS NOT NULL AND NOT isnan(dropoff_latitude)
), r AS (
  SELECT x || [y] AS v FROM rows WHERE NOT is_test
), g(k, i, j, a) AS (
  SELECT 0, i, j, covar_pop(v[i], v[j])
  FROM r, range(1, 16) p(i), range(1, 17) q(j) GROUP BY i, j
  UNION ALL
  SELECT k + 1, i, j, CASE WHEN i = k + 1 THEN a / pv ELSE a - pc * pr / pv END
  FROM (SELECT *,
               max(a) FILTER (WHERE i = k + 1 AND j = k + 1) OVER () AS pv,
               max(a) FILTER (WHERE i = k + 1) OVER (PARTITION BY j) AS pr,
               max(a) FILTER (WHERE j = k + 1) OVER (PARTITION BY i) AS pc
        FROM g)
  WHERE k < 15
), coef AS (
  SELECT i, a AS b FROM g WHERE k = 15 AND j = 16
), means AS (
  SELECT i, avg(v[i]) AS m FROM r, range(1, 17) p(i) GROUP BY i
), intercept AS (
  SELECT (SELECT m FROM means WHERE i = 16) - sum(b * m) AS b0 FROM coef JOIN means USING (i)
), pred AS (
  SELECT rows.id, rows.y, (SELECT b0 FROM intercept) + sum(coef.b * rows.x[coef.i]) AS p
  FROM rows, coef WHERE rows.is_test GROUP BY rows.id, rows.y
)
, names(i, term) AS (
  VALUES (1, 'passenger_count'), (2, 'pickup_longitude'), (3, 'pickup_latitude'), (4, 'dropoff_longitude'), (5, 'dropoff_latitude'), (6, 'log_trip_distance'), (7, 'pickup_month'), (8, 'pickup_hour'), (9, 'pickup_minute'), (10, 'Day_Monday'), (11, 'Day_Tuesday'), (12, 'Day_Wednesday'), (13, 'Day_Thursday'), (14, 'Day_Friday'), (15, 'Day_Saturday')
)
SELECT 'intercept' AS term, b0 AS coefficient FROM intercept
UNION ALL
SELECT term, b AS coefficient FROM coef JOIN names USING (i)
