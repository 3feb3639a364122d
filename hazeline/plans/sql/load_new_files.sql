-- The outcome for each file that was not loaded before.
-- omits: id
-- uses: loadable_files
SELECT file_name, f.feed,
       CASE WHEN index_record_ts IS NULL THEN 'bad'
            WHEN bool_or(index_record_ts IS NULL) OVER (PARTITION BY f.feed) THEN 'held'
            ELSE 'loaded' END AS outcome,
       index_record_ts, record_count, json_version
FROM landed_files f ANTI JOIN load_history USING (file_name) LEFT JOIN loadable_files USING (file_name)
