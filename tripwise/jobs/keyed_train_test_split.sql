-- Held out when the seeded MD5 key hash mod 100 is at least 80.
SELECT id, CAST('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 100 >= 80 AS is_test
FROM filtered_trips
