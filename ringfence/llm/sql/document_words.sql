-- Each document's words: the runs between ASCII white space.
SELECT doc_id, coalesce(text, '') AS text,
       regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words
FROM documents
