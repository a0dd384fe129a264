-- Play records failing validation, first reason.
WITH r AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", timestamp, value, decode(value) AS v FROM play_log),
f AS (
    SELECT "partition", "offset", timestamp, value, v,
           CASE WHEN v IS NULL THEN NULL WHEN rtrim(v, ',') = '' AND v <> '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(v, ','), ',') END AS x
    FROM r
),
p AS (
    SELECT "partition", "offset", timestamp, value, v, len(x) AS n, x[2] AS type, x[3] AS createtime,
           CASE WHEN regexp_full_match(x[1], '[+-]?[0-9]+') THEN try_cast(x[1] AS BIGINT) END AS id,
           CASE WHEN regexp_full_match(x[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN timezone('UTC', try_strptime(x[3], '%Y-%m-%d %H:%M:%S')) END AS event_time
    FROM f
)
SELECT "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value' WHEN n < 3 THEN 'field_count'
            WHEN id IS NULL THEN 'bad_id' WHEN event_time IS NULL THEN 'bad_time' END AS reason, v AS raw
FROM p WHERE value IS NULL OR n < 3 OR id IS NULL OR event_time IS NULL
