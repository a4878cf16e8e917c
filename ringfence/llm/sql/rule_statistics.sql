-- uses: document_words
-- The counts behind the fixed quality rules, and their verdict.
WITH windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS passage
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT DISTINCT doc_id, words FROM document_words)
    )
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
         range(8) AS steps(step)
    GROUP BY doc_id
), lined AS (
    SELECT *, [line FOR line IN split(text, chr(10)) IF regexp_matches(line, '[^ \t-\r]')] AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[ \t-\r]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN repeated USING (doc_id)
