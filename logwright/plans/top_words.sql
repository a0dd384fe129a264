-- The 100 most frequent tokens, ties by word.
WITH r AS (SELECT DISTINCT ON ("partition", "offset") decode(value) AS v FROM text_log),
f AS (
    SELECT CASE WHEN rtrim(v, ',') = '' AND v <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(v, ','), ',') END AS toks
    FROM r WHERE v IS NOT NULL
),
c AS (SELECT w AS word, count(*) AS count FROM (SELECT unnest(toks) AS w FROM f) GROUP BY w)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM c
) WHERE rank <= 100
