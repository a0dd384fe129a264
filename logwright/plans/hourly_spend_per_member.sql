-- Spend per masked id and UTC hour of a valid createtime.
WITH r AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", value, try(decode(value)) AS raw FROM purchase_log),
o AS (
    SELECT *, coalesce(json_valid(raw), false) AND json_type(CASE WHEN json_valid(raw) THEN raw END) = 'OBJECT' AS is_object FROM r
),
oj AS (
    SELECT *, CASE WHEN is_object THEN raw END AS j FROM o
),
c AS (
    SELECT *,
           CASE WHEN is_object AND json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS id,
           CASE WHEN is_object AND json_type(j, '$.goods') = 'VARCHAR' THEN json_extract_string(j, '$.goods') END AS goods,
           CASE WHEN is_object AND json_type(j, '$.createtime') = 'VARCHAR' THEN json_extract_string(j, '$.createtime') END AS createtime,
           CASE WHEN is_object AND (json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     OR (json_type(j, '$.amount') = 'VARCHAR'
                         AND regexp_full_match(json_extract_string(j, '$.amount'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
                THEN CAST(json_extract_string(j, '$.amount') AS DECIMAL(38, 9)) END AS amount
    FROM oj
),
q AS (
    SELECT *, CASE WHEN value IS NULL THEN 'null_value' WHEN NOT is_object THEN 'malformed_json'
                   WHEN id IS NULL OR length(id) < 5 THEN 'bad_id' WHEN amount IS NULL THEN 'bad_amount' END AS reason
    FROM c
),
v AS (SELECT *, '****' || substr(id, 6) || '****' AS masked_id FROM q WHERE reason IS NULL),
h AS (
    SELECT masked_id, amount,
           CASE WHEN regexp_full_match(createtime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN timezone('UTC', try_strptime(createtime, '%Y-%m-%d %H:%M:%S')) END AS t
    FROM v
)
SELECT masked_id, to_timestamp(floor(epoch(t) / 3600) * 3600) AS hour_start, CAST(sum(amount) AS DOUBLE) AS total, count(*) AS purchases
FROM h WHERE t IS NOT NULL GROUP BY ALL
