WITH found(index_name, key_value, show_id) AS (
    SELECT 'type', type, show_id FROM titles
    UNION SELECT 'release_year', release_year::TEXT, show_id FROM titles
    UNION SELECT 'year_added', year_added::TEXT, show_id FROM titles
    UNION SELECT 'genre_id', genre_id::TEXT, show_id FROM title_genres
    UNION SELECT 'country_id', country_id::TEXT, show_id FROM title_countries
    UNION SELECT 'director_id', director_id::TEXT, show_id FROM title_directors
    UNION SELECT 'actor_id', actor_id::TEXT, show_id FROM title_cast
)
SELECT index_name, key_value, count(*) AS n_rows, count(titles.show_id) AS n_titles,
    count(*) FILTER (type = 'Movie') AS n_movies, min(release_year) AS first_year, max(release_year) AS last_year
FROM found LEFT JOIN titles ON found.show_id = titles.show_id
WHERE key_value IS NOT NULL
GROUP BY index_name, key_value
