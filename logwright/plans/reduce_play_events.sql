-- Newest valid play event per id-createtime key; repeated keys get one dash.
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
v AS (
    SELECT *, CAST(id AS VARCHAR) || '-' || createtime AS event_key,
           row_number() OVER (PARTITION BY CAST(id AS VARCHAR) || '-' || createtime ORDER BY "offset" DESC, "partition" DESC) AS rn,
           count(*) OVER (PARTITION BY CAST(id AS VARCHAR) || '-' || createtime) AS c
    FROM p WHERE value IS NOT NULL AND n = 3 AND id IS NOT NULL
)
SELECT event_key, id, CASE WHEN c > 1 THEN type || '-' ELSE type END AS type, createtime FROM v WHERE rn = 1
