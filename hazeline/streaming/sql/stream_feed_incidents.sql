-- Failed polls, split wherever more than 90 minutes pass.
-- uses: land_feed_snapshots
WITH failed AS (
    SELECT r.feed, requested_at, outcome,
           requested_at > lag(requested_at)
               OVER (PARTITION BY r.feed ORDER BY requested_at) + INTERVAL 90 MINUTES AS after_pause
    FROM feed_responses r JOIN land_feed_snapshots USING (response_id) WHERE target_name IS NULL
)
SELECT feed, min(requested_at) AS first_failure, max(requested_at) AS last_failure, count(*) AS failures,
       count(*) FILTER (outcome = 'http_error') AS http_errors
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY feed ORDER BY requested_at) AS incident FROM failed)
GROUP BY feed, incident
