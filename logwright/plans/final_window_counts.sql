-- Final counts per id and minute of windows closed on every partition, 30 s of grace.
WITH r AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", decode(value) AS v FROM message_log),
f AS (
    SELECT "partition", "offset",
           CASE WHEN rtrim(v, ',') = '' AND v <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(v, ','), ',') END AS x
    FROM r WHERE v IS NOT NULL
),
p AS (
    SELECT "partition", "offset", x[1] AS id,
           CASE WHEN regexp_full_match(x[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN timezone('UTC', try_strptime(x[3], '%Y-%m-%d %H:%M:%S')) END AS event_time
    FROM f WHERE len(x) >= 3
),
s AS (
    SELECT "partition", "offset", id, event_time,
           max(event_time) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS stream_time,
           to_timestamp(floor(epoch(event_time) / 60) * 60) AS window_start
    FROM p WHERE event_time IS NOT NULL
),
j AS (
    SELECT *, window_start + INTERVAL 60 SECOND AS window_end,
           window_start + INTERVAL 90 SECOND > stream_time AS counted
    FROM s
),
clock AS (SELECT min(m) AS c FROM (SELECT max(stream_time) AS m FROM j GROUP BY "partition"))
SELECT id, window_start, window_end, count(*) AS count FROM j, clock
WHERE counted AND window_end + INTERVAL 30 SECOND <= clock.c GROUP BY id, window_start, window_end
