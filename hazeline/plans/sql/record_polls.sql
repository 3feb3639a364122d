-- Each failed poll, with its feed's last good poll before it.
-- uses: land_feed_snapshots
WITH polls AS (
    SELECT r.*, outcome, snapshot_ts IS NULL AS failed FROM feed_responses r JOIN land_feed_snapshots USING (response_id)
)
SELECT response_id, feed, requested_at, http_status, outcome AS reason,
       CASE WHEN http_status != 200 THEN http_status || ' - ' || coalesce(payload, '') END AS message,
       (SELECT max(g.requested_at) FROM polls g
        WHERE g.feed = p.feed AND g.requested_at < p.requested_at AND NOT g.failed) AS last_good_at
FROM polls p
WHERE failed
