-- The landed files that have a snapshot time, a total and a version.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS doc,
           doc ->> '$.records[0].last_update' AS first_time,
           try_strptime(first_time, '%d-%m-%Y %H:%M:%S') AS index_record_ts
    FROM landed_files
)
SELECT *, try_cast(doc ->> '$.total' AS BIGINT) AS record_count, doc ->> '$.version' AS json_version
FROM parsed
WHERE regexp_full_match(first_time, '\d\d?-\d\d?-\d{4} \d\d?:\d\d?:\d\d?') AND index_record_ts IS NOT NULL
  AND regexp_full_match(doc ->> '$.total', '\d{1,18}')
  AND json_type(doc, '$.version') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
