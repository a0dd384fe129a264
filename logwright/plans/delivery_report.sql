-- Audit of every topic partition across the seven logs.
WITH a AS (
    SELECT * FROM purchase_log UNION ALL SELECT * FROM play_log UNION ALL SELECT * FROM message_log
    UNION ALL SELECT * FROM text_log UNION ALL SELECT * FROM update_log UNION ALL SELECT * FROM student_log
    UNION ALL SELECT * FROM user_log
)
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS records,
       count(*) - count(DISTINCT "offset") AS replayed, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM a GROUP BY topic, "partition"
