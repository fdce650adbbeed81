-- uses: resolve_titles, similarity_index, genre_tags
WITH seeds AS MATERIALIZED (
    SELECT request_id, show_id AS seed_show_id, type AS seed_type, term, weight AS seed_weight
    FROM resolve_titles JOIN similarity_index USING (show_id)
), cosines AS (
    SELECT request_id, seed_show_id, seed_type, show_id, sum(seed_weight * weight) AS cosine
    FROM seeds JOIN similarity_index USING (term)
    WHERE show_id != seed_show_id
    GROUP BY ALL
), ranked AS (
    SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY round(cosine, 9) DESC, show_id))::INT
        AS rank,
        seed_show_id, show_id, title, type, release_year, round(cosine, 3) AS similarity
    FROM cosines JOIN titles USING (show_id) JOIN saved_requests USING (request_id)
    WHERE same_type IS NOT TRUE OR type = seed_type
    QUALIFY rank <= coalesce(top_n, 10)
), known AS (
    SELECT show_id, list(genre_name) AS names FROM genre_tags WHERE genre_name != 'Unknown' GROUP BY show_id
)
SELECT ranked.*, coalesce(array_to_string(list_sort(list_intersect(a.names, b.names)), ', '), '') AS shared_genres
FROM ranked
LEFT JOIN known a ON a.show_id = ranked.seed_show_id
LEFT JOIN known b ON b.show_id = ranked.show_id
