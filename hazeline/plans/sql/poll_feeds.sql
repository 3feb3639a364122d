-- What replaying each recorded poll reports.
SELECT response_id, feed,
       endpoint || '?format=json&limit=' || coalesce(record_limit, 4000) AS request_url,
       CASE WHEN http_status = 200 THEN 'ok'
            WHEN http_status IS NULL THEN 'no_response' ELSE 'http_error' END AS outcome,
       CASE WHEN http_status = 200 THEN md5(payload) END AS body_md5,
       CASE WHEN http_status = 200 THEN strlen(payload) END AS body_bytes
FROM feed_responses
