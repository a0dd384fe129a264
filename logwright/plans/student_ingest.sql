-- Valid student lines as typed rows.
WITH r AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", decode(value) AS v FROM student_log),
f AS (
    SELECT "partition", "offset",
           CASE WHEN rtrim(v, ',') = '' AND v <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(v, ','), ',') END AS x
    FROM r WHERE v IS NOT NULL
),
p AS (
    SELECT "partition", "offset", x[1] AS name,
           CASE WHEN regexp_full_match(x[2], '[+-]?[0-9]+') THEN try_cast(x[2] AS INTEGER) END AS age,
           x[3] AS city,
           CASE WHEN regexp_full_match(x[4], '[+-]?[0-9]+') THEN try_cast(x[4] AS INTEGER) END AS room
    FROM f WHERE len(x) >= 4
)
SELECT * FROM p WHERE age IS NOT NULL AND room IS NOT NULL
