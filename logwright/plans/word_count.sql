-- Occurrences of each comma-separated token; trailing empty tokens dropped.
WITH r AS (SELECT DISTINCT ON ("partition", "offset") decode(value) AS v FROM text_log),
f AS (
    SELECT CASE WHEN rtrim(v, ',') = '' AND v <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(v, ','), ',') END AS toks
    FROM r WHERE v IS NOT NULL
)
SELECT w AS word, count(*) AS count FROM (SELECT unnest(toks) AS w FROM f) GROUP BY w
