-- Hopping 60 s / 30 s counts per id by record time; malformed lines under -1.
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
k AS (
    SELECT "partition", "offset", timestamp,
           CASE WHEN value IS NULL OR n <> 3 THEN -1 ELSE id END AS id
    FROM p
),
s AS (
    SELECT id, timestamp,
           max(timestamp) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS stream_time,
           floor(epoch_us(timestamp) / 30000000) * 30000000 AS last_start
    FROM k WHERE id IS NOT NULL
),
w AS (
    SELECT id, stream_time, make_timestamp(CAST(last_start - j * 30000000 AS BIGINT)) AS ws FROM s, (VALUES (0), (1)) t(j)
)
SELECT id, timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 60 SECOND) AS window_end, count(*) AS count
FROM w WHERE epoch_us(timezone('UTC', ws + INTERVAL 60 SECOND)) > epoch_us(stream_time) GROUP BY id, ws
