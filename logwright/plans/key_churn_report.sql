-- Per key: updates, deletes, malformed values, first and last time, and liveness.
WITH r AS (
    SELECT DISTINCT ON ("partition", "offset") decode(key) AS key, decode(value) AS value, "partition", "offset", timestamp
    FROM update_log WHERE key IS NOT NULL
),
c AS (
    SELECT *, value IS NOT NULL
              AND len(CASE WHEN rtrim(value, ',') = '' AND value <> '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(value, ','), ',') END) = 3 AS ok,
           row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM r
)
SELECT key, count(*) AS updates, count(*) FILTER (WHERE value IS NULL) AS deletes,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT ok) AS malformed,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen, bool_or(rn = 1 AND ok) AS live
FROM c GROUP BY key
