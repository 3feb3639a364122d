-- Landed snapshot files, and how often each was loaded.
SELECT file_name, array_to_string(string_split(file_name, '/')[:-2], '/') AS folder,
       strlen(payload) AS size_bytes, file_load_ts,
       (SELECT count(*) FROM load_history h WHERE h.file_name = f.file_name) AS times_loaded
FROM landed_files f
WHERE string_split(file_name, '/')[-1] GLOB 'air_quality_data_*.json.gz'
