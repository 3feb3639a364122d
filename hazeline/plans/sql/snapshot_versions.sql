-- The copies of each snapshot, best first.
-- uses: loadable_files
SELECT file_name, feed, index_record_ts, (row_number() OVER best_first)::INT AS version_rank,
       count(*) OVER (PARTITION BY feed, index_record_ts)::INT AS versions,
       first(file_name) OVER best_first AS winner_name, payload = first(payload) OVER best_first AS same_as_winner
FROM loadable_files
WINDOW best_first AS (PARTITION BY feed, index_record_ts ORDER BY file_load_ts DESC, file_name DESC)
