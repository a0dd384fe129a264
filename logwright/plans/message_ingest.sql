-- Valid messages (three or more fields, strict UTC createtime) with event time.
WITH r AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", decode(value) AS v FROM message_log),
f AS (
    SELECT "partition", "offset",
           CASE WHEN rtrim(v, ',') = '' AND v <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(v, ','), ',') END AS x
    FROM r WHERE v IS NOT NULL
),
p AS (
    SELECT "partition", "offset", x[1] AS id, x[2] AS type, x[3] AS createtime,
           CASE WHEN regexp_full_match(x[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN timezone('UTC', try_strptime(x[3], '%Y-%m-%d %H:%M:%S')) END AS event_time
    FROM f WHERE len(x) >= 3
)
SELECT * FROM p WHERE event_time IS NOT NULL
