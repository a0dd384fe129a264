-- Total spend, points and purchase count per masked member id over valid purchases.
WITH records AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", try(decode(value)) AS raw
    FROM purchase_log
),
checked AS (
    SELECT
        raw,
        json_type(raw, '$.id') AS id_type,
        json_extract_string(raw, '$.id') AS id,
        json_type(raw, '$.amount') AS amount_type,
        json_extract_string(raw, '$.amount') AS amount_text
    FROM records
    WHERE raw IS NOT NULL AND json_valid(raw) AND json_type(raw) = 'OBJECT'
),
valid AS (
    SELECT
        '****' || substr(id, 6) || '****' AS masked_id,
        CAST(amount_text AS DECIMAL(38, 9)) AS amount
    FROM checked
    WHERE id_type = 'VARCHAR' AND length(id) >= 5
      AND (amount_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           OR (amount_type = 'VARCHAR' AND regexp_full_match(amount_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
)
SELECT masked_id,
       CAST(sum(amount) AS DOUBLE) AS total,
       CAST(sum(amount) AS DOUBLE) / 10 AS points,
       count(*) AS purchases
FROM valid
GROUP BY masked_id
