WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS wording
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_order AS (PARTITION BY row_no ORDER BY place)
), repeated AS (FROM windows QUALIFY count(wording) OVER (PARTITION BY row_no, wording) > 1
), repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps (step) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (row_no)
