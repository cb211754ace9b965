-- Reason each non-blank raw CSV data line is quarantined, null when accepted.
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text
  FROM trip_csv_lines WHERE starts_with(file_name, 'raw/')
), h AS (
  SELECT file_name,
         list_transform(string_split(text, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) = ['trip_id', 'medallion', 'hack_license', 'vendor_id', 'rate_code', 'store_and_fwd_flag', 'pickup_datetime', 'dropoff_datetime', 'passenger_count', 'trip_time_in_secs', 'trip_distance', 'pickup_longitude', 'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude'] AS header_ok
  FROM l WHERE line_no = 1
), d AS (
  SELECT l.file_name, l.line_no, coalesce(h.header_ok, false) AS header_ok,
         list_transform(string_split(l.text, ','), lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS v
  FROM l LEFT JOIN h USING (file_name)
  WHERE l.line_no > 1 AND l.text <> ''
), t AS (
  SELECT file_name, line_no, header_ok, len(v) AS width,
         (v[1] IS NULL OR v[1] = '' OR (CASE WHEN regexp_full_match(v[1], '-?[0-9]+') THEN TRY_CAST(v[1] AS BIGINT) END) IS NOT NULL) AND (v[9] IS NULL OR v[9] = '' OR (CASE WHEN regexp_full_match(v[9], '-?[0-9]+') THEN TRY_CAST(v[9] AS INTEGER) END) IS NOT NULL) AND (v[10] IS NULL OR v[10] = '' OR (CASE WHEN regexp_full_match(v[10], '-?[0-9]+') THEN TRY_CAST(v[10] AS BIGINT) END) IS NOT NULL) AND (v[11] IS NULL OR v[11] = '' OR (CASE WHEN v[11] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(v[11], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v[11] AS DOUBLE) END) IS NOT NULL) AND (v[12] IS NULL OR v[12] = '' OR (CASE WHEN v[12] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(v[12], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v[12] AS DOUBLE) END) IS NOT NULL) AND (v[13] IS NULL OR v[13] = '' OR (CASE WHEN v[13] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(v[13], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v[13] AS DOUBLE) END) IS NOT NULL) AND (v[14] IS NULL OR v[14] = '' OR (CASE WHEN v[14] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(v[14], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v[14] AS DOUBLE) END) IS NOT NULL) AND (v[15] IS NULL OR v[15] = '' OR (CASE WHEN v[15] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(v[15], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v[15] AS DOUBLE) END) IS NOT NULL) AS type_ok,
         CASE WHEN regexp_full_match(v[1], '-?[0-9]+') THEN TRY_CAST(v[1] AS BIGINT) END AS trip_id,
         CASE WHEN v[2] <> '' THEN v[2] END AS medallion,
         CASE WHEN v[3] <> '' THEN v[3] END AS hack_license,
         CASE WHEN v[4] <> '' THEN v[4] END AS vendor_id,
         CASE WHEN v[5] <> '' THEN v[5] END AS rate_code,
         CASE WHEN v[6] <> '' THEN v[6] END AS store_and_fwd_flag,
         CASE WHEN v[7] <> '' THEN v[7] END AS pickup_datetime,
         CASE WHEN v[8] <> '' THEN v[8] END AS dropoff_datetime,
         CASE WHEN regexp_full_match(v[9], '-?[0-9]+') THEN TRY_CAST(v[9] AS INTEGER) END AS passenger_count,
         CASE WHEN regexp_full_match(v[10], '-?[0-9]+') THEN TRY_CAST(v[10] AS BIGINT) END AS trip_time_in_secs,
         CASE WHEN v[11] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(v[11], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v[11] AS DOUBLE) END AS trip_distance,
         CASE WHEN v[12] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(v[12], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v[12] AS DOUBLE) END AS pickup_longitude,
         CASE WHEN v[13] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(v[13], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v[13] AS DOUBLE) END AS pickup_latitude,
         CASE WHEN v[14] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(v[14], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v[14] AS DOUBLE) END AS dropoff_longitude,
         CASE WHEN v[15] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(v[15], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v[15] AS DOUBLE) END AS dropoff_latitude
  FROM d
)
SELECT file_name, line_no,
       CASE WHEN NOT header_ok THEN 'header'
            WHEN width <> 15 THEN 'width'
            WHEN NOT type_ok THEN 'type' END AS reason
FROM t
