-- The long readings after the merge.
-- uses: winning_resends
SELECT *, 'kept' AS action FROM station_readings ANTI JOIN winning_resends USING (feed, index_record_ts)
UNION ALL BY NAME
FROM resent_readings JOIN winning_resends USING (feed, index_record_ts, file_load_ts, file_name)
