-- '[text-lines]: key, value' per distinct record.
SELECT DISTINCT ON ("partition", "offset") "partition", "offset",
       '[text-lines]: ' || coalesce(decode(key), 'null') || ', ' || coalesce(decode(value), 'null') AS line
FROM text_log
