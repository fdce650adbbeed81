-- uses: genre_tags
WITH facets(show_id, t, r, g, c) AS (
    SELECT show_id, type, coalesce(rating, 'NR'), coalesce(genre_name, 'Unknown'), coalesce(country_name, 'Unknown')
    FROM titles
    LEFT JOIN genre_tags USING (show_id)
    LEFT JOIN (SELECT * FROM title_countries JOIN countries USING (country_id)) USING (show_id)
)
SELECT grouping(t, r, g, c)::INT AS rolled_up, coalesce(t, 'All') AS type, coalesce(r, 'All') AS rating,
    coalesce(g, 'All') AS genre_name, coalesce(c, 'All') AS country_name, count(DISTINCT show_id) AS n_titles
FROM facets
GROUP BY CUBE (t, r, g, c)
HAVING count(*) > 0
