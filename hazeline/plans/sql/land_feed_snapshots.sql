-- The outcome of landing each response.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS doc,
           doc ->> '$.records[0].last_update' AS first_time,
           CASE WHEN http_status = 200 AND regexp_full_match(first_time, '\d\d?-\d\d?-\d{4} \d\d?:\d\d?:\d\d?')
                THEN try_strptime(first_time, '%d-%m-%Y %H:%M:%S') END AS snapshot_ts,
           feed || strftime(snapshot_ts, '/%Y_%m_%d/air_quality_data_%Y_%m_%d_%H_%M_%S.json.gz') AS target_name
    FROM feed_responses
)
SELECT response_id, feed,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN doc IS NULL THEN 'invalid_json'
            WHEN coalesce(json_array_length(doc, '$.records'), 0) = 0 THEN 'no_records'
            WHEN coalesce(first_time, '') = '' THEN 'no_last_update'
            WHEN snapshot_ts IS NULL THEN 'bad_last_update'
            WHEN target_name IN (SELECT file_name FROM landed_files) THEN 'already_landed'
            WHEN row_number() OVER (PARTITION BY target_name ORDER BY requested_at, response_id) > 1 THEN 'duplicate'
            ELSE 'landed' END AS outcome,
       snapshot_ts, target_name
FROM parsed
