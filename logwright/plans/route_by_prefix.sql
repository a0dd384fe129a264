-- First match of AK- then UZI- in the upper-cased first field.
WITH r AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", decode(key) AS out_key, decode(value) AS out_value
    FROM text_log WHERE value IS NOT NULL
),
b AS (
    SELECT *, CASE WHEN contains(upper(split_part(out_value, ',', 1)), 'AK-') THEN 'ak'
                   WHEN contains(upper(split_part(out_value, ',', 1)), 'UZI-') THEN 'uzi' END AS branch
    FROM r
)
SELECT "partition", "offset", branch, out_key, out_value FROM b WHERE branch IS NOT NULL
