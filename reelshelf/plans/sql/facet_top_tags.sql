-- uses: explore_matches, genre_tags, country_tags
WITH tags(facet, show_id, name) AS (
    SELECT 'genre', * FROM genre_tags UNION ALL SELECT 'country', * FROM country_tags
)
SELECT request_id, facet, (row_number() OVER (PARTITION BY request_id, facet ORDER BY count(*) DESC, name))::INT
    AS rank,
    name, count(*) AS n_titles
FROM explore_matches JOIN tags USING (show_id)
GROUP BY request_id, facet, name
QUALIFY rank <= 15
