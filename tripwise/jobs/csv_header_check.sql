-- Each CSV file's header against its layout, and its count of non-blank data lines.
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM trip_csv_lines
), f AS (
  SELECT file_name,
         max(CASE WHEN line_no = 1 THEN text END) AS header,
         count(*) FILTER (WHERE line_no > 1 AND text <> '') AS data_lines
  FROM l GROUP BY file_name
), e AS (
  SELECT *,
         CASE WHEN starts_with(file_name, 'raw/') THEN 'raw' ELSE 'filtered' END AS layout,
         list_transform(string_split(header, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS names,
         CASE WHEN starts_with(file_name, 'raw/') THEN ['trip_id', 'medallion', 'hack_license', 'vendor_id', 'rate_code', 'store_and_fwd_flag', 'pickup_datetime', 'dropoff_datetime', 'passenger_count', 'trip_time_in_secs', 'trip_distance', 'pickup_longitude', 'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude']
              ELSE ['id', 'vendor_id', 'pickup_datetime', 'dropoff_datetime', 'passenger_count', 'trip_time_in_secs', 'trip_distance', 'pickup_longitude', 'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude'] END AS expected
  FROM f
)
SELECT file_name, layout,
       CASE WHEN header = array_to_string(expected, ',') THEN 'exact'
            WHEN names = expected THEN 'padded'
            WHEN len(names) = len(expected) AND list_sort(names) = list_sort(expected) THEN 'reordered'
            ELSE 'other' END AS header_status,
       CAST(data_lines AS BIGINT) AS data_lines
FROM e
