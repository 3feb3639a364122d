-- Old and new values in the snapshots that get replaced.
-- uses: winning_resends
WITH replacing AS (FROM winning_resends WHERE action = 'replaced'),
sides AS (
    SELECT *, false AS resent FROM station_readings SEMI JOIN replacing USING (feed, index_record_ts)
    UNION ALL
    SELECT *, true FROM resent_readings SEMI JOIN replacing USING (feed, index_record_ts, file_load_ts, file_name)
), lists AS (
    SELECT feed, index_record_ts, country, state, city, station, pollutant_id, resent,
           list_sort(list_distinct(list(pollutant_avg))) AS texts
    FROM sides GROUP BY ALL
), cells AS (
    SELECT * EXCLUDE (resent, texts), first(texts) FILTER (NOT resent) AS old_values,
           first(texts) FILTER (resent) AS new_values
    FROM lists GROUP BY ALL
)
SELECT *, CASE WHEN old_values IS NULL THEN 'added' WHEN new_values IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cells WHERE old_values IS DISTINCT FROM new_values
