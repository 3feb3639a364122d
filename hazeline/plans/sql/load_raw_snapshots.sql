-- The raw table's header columns.
-- omits: id
-- uses: loadable_files
SELECT feed, file_name, index_record_ts, record_count, json_version, file_load_ts, md5(payload) AS file_md5
FROM loadable_files
