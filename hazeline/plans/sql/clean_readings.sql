-- The records of each snapshot's winning file.
-- uses: loadable_files
WITH winners AS (
    FROM loadable_files
    QUALIFY row_number() OVER (PARTITION BY feed, index_record_ts ORDER BY file_load_ts DESC, file_name DESC) = 1
), records AS (
    SELECT index_record_ts, feed, file_name, file_load_ts, unnest(json_extract(doc, '$.records[*]')) AS r FROM winners
)
SELECT index_record_ts, r ->> '$.country' AS country, r ->> '$.state' AS state, r ->> '$.city' AS city,
       r ->> '$.station' AS station,
       CASE WHEN json_type(r, '$.latitude') = 'DOUBLE' OR regexp_full_match(r ->> '$.latitude', '-?\d+(\.\d+)?')
            THEN try_cast(r ->> '$.latitude' AS DECIMAL(12, 7)) END AS latitude,
       CASE WHEN json_type(r, '$.longitude') = 'DOUBLE' OR regexp_full_match(r ->> '$.longitude', '-?\d+(\.\d+)?')
            THEN try_cast(r ->> '$.longitude' AS DECIMAL(12, 7)) END AS longitude,
       r ->> '$.pollutant_id' AS pollutant_id, r ->> '$.max_value' AS pollutant_max,
       r ->> '$.min_value' AS pollutant_min, r ->> '$.avg_value' AS pollutant_avg, feed, file_name, file_load_ts
FROM records
