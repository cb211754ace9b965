-- Every filtered CSV file read as one table with the declared filtered layout.
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text
  FROM trip_csv_lines WHERE starts_with(file_name, 'filtered/')
), h AS (
  SELECT file_name,
         list_transform(string_split(text, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) = ['id', 'vendor_id', 'pickup_datetime', 'dropoff_datetime', 'passenger_count', 'trip_time_in_secs', 'trip_distance', 'pickup_longitude', 'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude'] AS header_ok
  FROM l WHERE line_no = 1
), d AS (
  SELECT l.file_name, l.line_no, coalesce(h.header_ok, false) AS header_ok,
         list_transform(string_split(l.text, ','), lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS v
  FROM l LEFT JOIN h USING (file_name)
  WHERE l.line_no > 1 AND l.text <> ''
), t AS (
  SELECT file_name, line_no, header_ok, len(v) AS width,
         true AS type_ok,
         CASE WHEN regexp_full_match(v[1], '-?[0-9]+') THEN TRY_CAST(v[1] AS BIGINT) END AS id,
         CASE WHEN v[2] <> '' THEN v[2] END AS vendor_id,
         CASE WHEN regexp_full_match(trim(v[3]), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN TRY_CAST(replace(trim(v[3]), 'T', ' ') AS TIMESTAMP) END AS pickup_datetime,
         CASE WHEN regexp_full_match(trim(v[4]), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN TRY_CAST(replace(trim(v[4]), 'T', ' ') AS TIMESTAMP) END AS dropoff_datetime,
         CASE WHEN regexp_full_match(v[5], '-?[0-9]+') THEN TRY_CAST(v[5] AS INTEGER) END AS passenger_count,
         CASE WHEN regexp_full_match(v[6], '-?[0-9]+') THEN TRY_CAST(v[6] AS INTEGER) END AS trip_time_in_secs,
         CASE WHEN v[7] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(v[7], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v[7] AS DOUBLE) END AS trip_distance,
         CASE WHEN v[8] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(v[8], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v[8] AS DOUBLE) END AS pickup_longitude,
         CASE WHEN v[9] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(v[9], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v[9] AS DOUBLE) END AS pickup_latitude,
         CASE WHEN v[10] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(v[10], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v[10] AS DOUBLE) END AS dropoff_longitude,
         CASE WHEN v[11] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(v[11], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v[11] AS DOUBLE) END AS dropoff_latitude
  FROM d
)
SELECT id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_time_in_secs, trip_distance, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
FROM t WHERE header_ok AND width = 11
