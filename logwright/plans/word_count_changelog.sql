-- Running count per token in arrival order (offset, partition, position in the line).
WITH r AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", decode(value) AS v FROM text_log),
f AS (
    SELECT "partition", "offset",
           CASE WHEN rtrim(v, ',') = '' AND v <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(v, ','), ',') END AS toks
    FROM r WHERE v IS NOT NULL
),
o AS (SELECT "partition", "offset", unnest(toks) AS word, unnest(generate_series(0, len(toks) - 1)) AS position FROM f)
SELECT "partition", "offset", CAST(position AS INTEGER) AS position, word,
       count(*) OVER (PARTITION BY word ORDER BY "offset", "partition", position ROWS UNBOUNDED PRECEDING) AS count
FROM o
