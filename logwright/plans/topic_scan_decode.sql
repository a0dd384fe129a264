-- The six text logs with key and value decoded, one row per record.
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", timestamp,
       decode(key) AS key_text, decode(value) AS value_text
FROM (
    SELECT * FROM purchase_log UNION ALL SELECT * FROM play_log UNION ALL SELECT * FROM message_log
    UNION ALL SELECT * FROM text_log UNION ALL SELECT * FROM update_log UNION ALL SELECT * FROM student_log)
