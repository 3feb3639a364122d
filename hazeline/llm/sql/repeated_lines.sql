-- Each document without the lines whose key is in ten documents or more.
WITH numbered AS (
    SELECT row_number() OVER () AS row_id, dense_rank() OVER (ORDER BY doc_id, text) AS document, doc_id,
           string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, E' \t\n\f\r' || chr(11)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT row_id, document, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM numbered)
), judged AS (
    SELECT *, key != '' AND count(DISTINCT document) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY row_id, doc_id
