-- Events of each player in sessions with less than 30 minutes between them.
WITH r AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", timestamp, value, decode(value) AS v FROM play_log),
f AS (
    SELECT "partition", "offset", timestamp, value, v,
           CASE WHEN v IS NULL THEN NULL WHEN rtrim(v, ',') = '' AND v <> '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(v, ','), ',') END AS x
    FROM r
),
events AS (
    SELECT CASE WHEN regexp_full_match(x[1], '[+-]?[0-9]+') THEN try_cast(x[1] AS BIGINT) END AS id,
           CASE WHEN regexp_full_match(x[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(x[3], '%Y-%m-%d %H:%M:%S') END AS t
    FROM f WHERE len(x) >= 3
),
marked AS (
    SELECT *, CAST(coalesce(t - lag(t) OVER (PARTITION BY id ORDER BY t) >= INTERVAL 30 MINUTE, true) AS INT) AS begins
    FROM events WHERE id IS NOT NULL AND t IS NOT NULL
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY id ORDER BY t) AS n FROM marked)
SELECT id, min(t) AS session_start, max(t) AS session_end, count(*) AS events FROM numbered GROUP BY id, n
