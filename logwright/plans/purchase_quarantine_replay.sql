-- Rewards over valid purchases and over broken ones whose last repair is valid.
WITH records AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", try(decode(value)) AS raw, false AS is_repair FROM purchase_log
    UNION ALL
    SELECT "partition", "offset", try(decode(value)), true
    FROM (SELECT "partition", "offset", arg_max(coalesce(value, ''::BLOB), attempt) AS value FROM purchase_repairs GROUP BY ALL)
    WHERE ("partition", "offset") IN (SELECT ("partition", "offset") FROM purchase_log)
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
        '****' || substr(id, 6) || '****' AS masked_id, "partition", "offset", is_repair,
        CAST(amount_text AS DECIMAL(38, 9)) AS amount
    FROM checked
    WHERE id_type = 'VARCHAR' AND length(id) >= 5
      AND (amount_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           OR (amount_type = 'VARCHAR' AND regexp_full_match(amount_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
),
counted AS (
    SELECT * FROM valid
    WHERE NOT is_repair OR ("partition", "offset") NOT IN (SELECT ("partition", "offset") FROM valid WHERE NOT is_repair)
)
SELECT masked_id,
       CAST(sum(amount) AS DOUBLE) AS total,
       CAST(sum(amount) AS DOUBLE) / 10 AS points,
       count(*) AS purchases,
       count(*) FILTER (is_repair) AS repaired
FROM counted
GROUP BY masked_id
