-- The landed files plus the responses that land.
-- uses: land_feed_snapshots
SELECT file_name, feed, file_load_ts, payload FROM landed_files
UNION ALL
SELECT target_name, r.feed, requested_at, payload
FROM feed_responses r JOIN land_feed_snapshots USING (response_id) WHERE outcome = 'landed'
