-- Resent purchases per masked member id: what is left without them, and the points credited in excess.
WITH records AS (
    SELECT *, row_number() OVER (PARTITION BY "partition", "key", value ORDER BY "offset") > 1 AS resent
    FROM (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "key", value, try(decode(value)) AS raw FROM purchase_log)
),
checked AS (
    SELECT
        records.*,
        json_type(raw, '$.id') AS id_type,
        json_extract_string(raw, '$.id') AS id,
        json_type(raw, '$.amount') AS amount_type,
        json_extract_string(raw, '$.amount') AS amount_text
    FROM records
    WHERE raw IS NOT NULL AND json_valid(raw) AND json_type(raw) = 'OBJECT'
),
valid AS (
    SELECT
        '****' || substr(id, 6) || '****' AS masked_id, resent,
        CAST(amount_text AS DECIMAL(38, 9)) AS amount
    FROM checked
    WHERE id_type = 'VARCHAR' AND length(id) >= 5
      AND (amount_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           OR (amount_type = 'VARCHAR' AND regexp_full_match(amount_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
)
SELECT masked_id,
       count(*) FILTER (NOT resent) AS purchases,
       CAST(coalesce(sum(amount) FILTER (NOT resent), 0) AS DOUBLE) AS total,
       count(*) FILTER (resent) AS resends,
       CAST(sum(amount) FILTER (resent) AS DOUBLE) / 10 AS excess_points
FROM valid
GROUP BY masked_id
HAVING count(*) FILTER (resent) > 0
