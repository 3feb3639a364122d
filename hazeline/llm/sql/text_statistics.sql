-- The counts behind the fixed quality rules.
WITH numbered AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_id, place, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS triple
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM numbered)
    WINDOW along AS (PARTITION BY row_id ORDER BY place)
), covered AS (
    SELECT DISTINCT row_id, unnest([place, place + 1, place + 2])
    FROM (FROM windows WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_id, triple) > 1)
), repeats AS (
    SELECT row_id, count(*) AS repeated FROM covered GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM numbered LEFT JOIN repeats USING (row_id)
