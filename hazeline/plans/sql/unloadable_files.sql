-- The landed files that are not loadable, and the first thing wrong with each.
-- uses: loadable_files
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS doc,
           doc ->> '$.records[0].last_update' AS first_time
    FROM landed_files ANTI JOIN loadable_files USING (file_name)
)
SELECT file_name, feed, file_load_ts,
       CASE WHEN payload = '' THEN 'empty'
            WHEN doc IS NULL THEN 'invalid_json'
            WHEN coalesce(json_array_length(doc, '$.records'), 0) = 0 THEN 'no_records'
            WHEN coalesce(first_time, '') = '' THEN 'no_last_update'
            WHEN NOT regexp_full_match(first_time, '\d\d?-\d\d?-\d{4} \d\d?:\d\d?:\d\d?')
                 OR try_strptime(first_time, '%d-%m-%Y %H:%M:%S') IS NULL THEN 'bad_last_update'
            WHEN regexp_full_match(doc ->> '$.total', '\d{1,18}') THEN 'bad_version'
            ELSE 'bad_total' END AS fault
FROM parsed
