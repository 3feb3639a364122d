-- What each feed-day holds, which compaction does not change.
-- omits: files_before
-- omits: files_after
SELECT feed, index_record_ts::DATE AS snapshot_date, count(*) AS readings, count(DISTINCT index_record_ts) AS snapshots,
       count(DISTINCT date_trunc('hour', file_load_ts)) AS loads,
       max(index_record_ts)::DATE < (SELECT max(index_record_ts)::DATE FROM station_readings) AS compacted
FROM station_readings
GROUP BY feed, snapshot_date
