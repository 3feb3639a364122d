-- The files of the merged readings.
-- uses: merged_readings
SELECT feed, index_record_ts, file_name, file_load_ts, action, count(*) AS readings, count(DISTINCT station) AS stations
FROM merged_readings GROUP BY ALL
