-- Every header name of every CSV file, as given and trimmed of outer white space.
WITH h AS (
  SELECT file_name, string_split(regexp_replace(line, '\r$', ''), ',') AS parts
  FROM trip_csv_lines WHERE line_no = 1
), p AS (
  SELECT file_name, parts, unnest(generate_series(1, len(parts))) AS i FROM h
)
SELECT file_name, CAST(i AS INTEGER) AS position, parts[i] AS raw_name,
       regexp_replace(parts[i], '^\s+|\s+$', '', 'g') AS name
FROM p
