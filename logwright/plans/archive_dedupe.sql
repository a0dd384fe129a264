-- One row per record across the seven logs.
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", timestamp FROM (
    SELECT * FROM purchase_log UNION ALL SELECT * FROM play_log UNION ALL SELECT * FROM message_log
    UNION ALL SELECT * FROM text_log UNION ALL SELECT * FROM update_log UNION ALL SELECT * FROM student_log
    UNION ALL SELECT * FROM user_log)
