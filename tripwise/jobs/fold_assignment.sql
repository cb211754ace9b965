-- Fold (hash mod 3) of each training row of the keyed split.
SELECT id, CAST(CAST('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 3 AS INTEGER) AS fold
FROM filtered_trips
WHERE CAST('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 80
