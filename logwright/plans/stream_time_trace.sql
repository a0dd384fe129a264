-- Running maximum event time per partition in offset order, for every valid message.
WITH r AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", decode(value) AS v FROM message_log),
f AS (
    SELECT "partition", "offset",
           CASE WHEN rtrim(v, ',') = '' AND v <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(v, ','), ',') END AS x
    FROM r WHERE v IS NOT NULL
),
p AS (
    SELECT "partition", "offset",
           CASE WHEN regexp_full_match(x[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN timezone('UTC', try_strptime(x[3], '%Y-%m-%d %H:%M:%S')) END AS event_time
    FROM f WHERE len(x) >= 3
),
s AS (
    SELECT "partition", "offset", event_time,
           max(event_time) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS stream_time
    FROM p WHERE event_time IS NOT NULL
)
SELECT *, CAST(epoch(stream_time) - epoch(event_time) AS BIGINT) AS behind_seconds FROM s
