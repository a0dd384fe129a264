-- Newest record per key, tombstones kept.
WITH r AS (
    SELECT DISTINCT ON ("partition", "offset") decode(key) AS key, "partition", "offset", timestamp, decode(value) AS value
    FROM update_log WHERE key IS NOT NULL
),
l AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn FROM r)
SELECT key, "partition", "offset", timestamp, value FROM l WHERE rn = 1
