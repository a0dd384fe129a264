-- Per keyed record: the value when it has exactly three fields, else a delete (null).
SELECT DISTINCT ON ("partition", "offset") "partition", "offset", decode(key) AS key,
       CASE WHEN value IS NOT NULL
             AND len(CASE WHEN rtrim(decode(value), ',') = '' AND decode(value) <> '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(decode(value), ','), ',') END) = 3
            THEN decode(value) END AS new_value
FROM update_log WHERE key IS NOT NULL
