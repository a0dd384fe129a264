-- Play events per id and event-time minute, dropping records late for their window.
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
),
s AS (
    SELECT id, event_time,
           max(event_time) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS stream_time,
           to_timestamp(floor(epoch(event_time) / 60) * 60) AS window_start
    FROM p WHERE value IS NOT NULL AND n >= 3 AND id IS NOT NULL AND event_time IS NOT NULL
)
SELECT id, window_start, window_start + INTERVAL 60 SECOND AS window_end, count(*) AS count
FROM s WHERE window_start + INTERVAL 60 SECOND > stream_time GROUP BY id, window_start
