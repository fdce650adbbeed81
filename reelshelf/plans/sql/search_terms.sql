-- How often each title, and each search request, has each word and word pair.
-- uses: stop_words, title_corpus
WITH texts(show_id, request_id, text) AS (
    SELECT show_id, NULL, array_to_string([
        field FOR field IN [title, title, title, genres, genres, description, cast_list, directors, countries, type,
            rating]
        IF lower(field) != 'unknown'
    ], ' ')
    FROM title_corpus
    UNION ALL SELECT NULL, request_id, query_text FROM saved_requests WHERE page = 'search'
), split AS (
    SELECT show_id, request_id,
        [word FOR word IN regexp_extract_all(lower(text), '[\pL\pN_]{2,}') IF NOT list_contains(stop_list, word)]
            AS words
    FROM texts, stop_words
)
SELECT show_id, request_id, term, count(*) AS tf
FROM (SELECT *, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term FROM split)
GROUP BY ALL
