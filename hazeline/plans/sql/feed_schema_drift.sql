-- Every key of every record, with its JSON type.
-- uses: loadable_files
WITH records AS (
    SELECT feed, json_version, file_name, index_record_ts, unnest(json_extract(doc, '$.records[*]')) AS r
    FROM loadable_files
), fields AS (
    SELECT *, unnest(json_keys(r)) AS field, unnest(json_type(r, '$.*')) AS kind
    FROM records WHERE json_type(r) = 'OBJECT'
)
SELECT feed, json_version, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS records, count(DISTINCT file_name) AS files, min(index_record_ts) AS first_seen,
       max(index_record_ts) AS last_seen
FROM fields GROUP BY ALL
