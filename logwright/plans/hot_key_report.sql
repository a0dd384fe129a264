-- Ten most frequent keys per topic and their share of its distinct records.
WITH a AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, key FROM (
        SELECT * FROM purchase_log UNION ALL SELECT * FROM play_log UNION ALL SELECT * FROM message_log
        UNION ALL SELECT * FROM text_log UNION ALL SELECT * FROM update_log UNION ALL SELECT * FROM student_log
        UNION ALL SELECT * FROM user_log)
),
t AS (SELECT topic, count(*) AS total FROM a GROUP BY topic),
k AS (SELECT topic, key, count(*) AS records FROM a WHERE key IS NOT NULL GROUP BY topic, key),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key) AS rank FROM k)
SELECT r.topic, CAST(rank AS INTEGER) AS rank, key, records, records / total AS share
FROM r JOIN t USING (topic) WHERE rank <= 10
