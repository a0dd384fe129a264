-- Latest value per key; a null latest value deletes the key.
WITH r AS (
    SELECT DISTINCT ON ("partition", "offset") decode(key) AS key, decode(value) AS value, "partition", "offset"
    FROM update_log WHERE key IS NOT NULL
),
l AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn FROM r)
SELECT key, value, "partition", "offset" FROM l WHERE rn = 1 AND value IS NOT NULL
