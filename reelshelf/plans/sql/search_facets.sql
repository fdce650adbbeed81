-- uses: search_hits, genre_tags
WITH facets(facet, show_id, facet_value) AS (
    SELECT 'type', show_id, type FROM titles
    UNION ALL SELECT 'rating', show_id, rating FROM titles WHERE rating IS NOT NULL
    UNION ALL SELECT 'genre', * FROM genre_tags
)
SELECT request_id, facet, facet_value, count(*) AS n_titles FROM search_hits JOIN facets USING (show_id) GROUP BY ALL
