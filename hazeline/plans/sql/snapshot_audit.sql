-- Each file's records against its total, its first time and its name.
-- uses: loadable_files
SELECT file_name, index_record_ts, record_count, json_array_length(doc, '$.records')::BIGINT AS records_present,
       record_count - records_present AS records_missing,
       records_present - len([t FOR t IN (doc ->> '$.records[*].last_update') IF t = first_time]) AS other_time_records,
       NOT starts_with(file_name, feed || strftime(index_record_ts, '/%Y_%m_%d/air_quality_data_%Y_%m_%d_%H_%M_%S'))
           AS misfiled
FROM loadable_files
