-- The resent files that beat every stored file of their snapshot.
WITH best AS (
    FROM (SELECT DISTINCT feed, index_record_ts, file_load_ts, file_name FROM resent_readings)
    QUALIFY row_number() OVER (PARTITION BY feed, index_record_ts ORDER BY file_load_ts DESC, file_name DESC) = 1
)
SELECT b.*, if(count(s.file_name) = 0, 'inserted', 'replaced') AS action
FROM best b LEFT JOIN station_readings s ON s.feed = b.feed AND s.index_record_ts = b.index_record_ts
GROUP BY ALL
HAVING count(*) FILTER (s.file_load_ts > b.file_load_ts OR s.file_load_ts = b.file_load_ts
       AND s.file_name >= b.file_name) = 0
