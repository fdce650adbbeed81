-- How often each stored title, and each incoming one, has each of the recommender's terms.
-- uses: white_space, stop_words, stored_links, incoming_titles, incoming_names
WITH described(origin, show_id, description) AS (
    SELECT 'stored', show_id, description FROM titles
    UNION ALL SELECT 'incoming', show_id, description FROM incoming_titles
), credited(origin, show_id, dimension, name) AS (
    SELECT 'stored', show_id, dimension, name FROM stored_links SEMI JOIN titles USING (show_id)
    UNION ALL SELECT 'incoming', show_id, dimension, name FROM incoming_names
), tokens(origin, show_id, term, times) AS (
    SELECT origin, show_id, unnest(regexp_extract_all(lower(description), '[\pL\pN_]+')), 1 FROM described
    UNION ALL
    SELECT origin, show_id, regexp_replace(lower(name), '[^a-z0-9]', '', 'g'),
        CASE dimension WHEN 'genres' THEN 3 WHEN 'directors' THEN 2 ELSE 1 END
    FROM credited, white_space
    WHERE lower(trim(name, blanks)) != 'unknown'
)
SELECT origin, show_id, term, sum(times)::BIGINT AS tf
FROM tokens, stop_words
WHERE length(term) >= 2 AND NOT list_contains(stop_list, term)
GROUP BY ALL
