-- Every field of every export record, under its lower-case header.
WITH records AS (
    SELECT file_id, unnest(texts) AS text, generate_subscripts(texts, 1) AS record
    FROM (SELECT file_id, regexp_extract_all(file_text, '(?:[^"\r\n]|"[^"]*")+') AS texts FROM ledger_exports)
),
fields AS (
    SELECT file_id, record, len(texts) AS width, unnest(texts) AS text, generate_subscripts(texts, 1) AS place
    FROM (SELECT *, regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS texts FROM records)
),
unquoted AS (
    SELECT * REPLACE (nullif(if(text LIKE '"%', replace(text[2:-2], '""', '"'), text), '') AS text) FROM fields
)
SELECT f.file_id, f.record, f.width = h.width AS fits, lower(h.text) AS header, f.text
FROM unquoted AS f
JOIN unquoted AS h ON h.file_id = f.file_id AND h.place = f.place AND h.record = 1
WHERE f.record > 1
