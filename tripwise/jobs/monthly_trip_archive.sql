-- Trips and source files per pickup month, over the readable lines of raw/*.csv.
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text
  FROM trip_csv_lines WHERE regexp_full_match(file_name, 'raw/[^/]*\.csv')
), good AS (
  SELECT DISTINCT file_name FROM l
  WHERE line_no = 1
    AND list_transform(string_split(text, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) = ['trip_id', 'medallion', 'hack_license', 'vendor_id', 'rate_code', 'store_and_fwd_flag', 'pickup_datetime', 'dropoff_datetime', 'passenger_count', 'trip_time_in_secs', 'trip_distance', 'pickup_longitude', 'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude']
), t AS (
  SELECT file_name, trim(regexp_replace(string_split(text, ',')[7], '^"(.*)"$', '\1'), E' \t\n\x0b\x0c\r') AS pickup
  FROM l JOIN good USING (file_name)
  WHERE line_no > 1 AND len(string_split(text, ',')) = 15
)
SELECT coalesce(CASE WHEN regexp_full_match(pickup, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                     THEN strftime(TRY_CAST(pickup AS TIMESTAMP), '%Y-%m') END, 'unknown') AS month,
       count(*) AS trips,
       count(DISTINCT file_name) AS files
FROM t GROUP BY 1
