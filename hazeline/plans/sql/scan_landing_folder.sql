-- What a round trip through a folder must give back.
SELECT file_name, md5(payload) AS file_md5, json_valid(payload) AS is_json,
       CASE WHEN json_type(doc, '$.records') = 'ARRAY' THEN json_array_length(doc, '$.records')::BIGINT END AS records
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS doc FROM landed_files)
WHERE payload <> ''
