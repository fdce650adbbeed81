-- uses: country_tags, genre_tags
WITH leaders AS (
    SELECT country_name, genre_name AS top_genre, count(*) AS n_titles, sum(count(*)) OVER country AS weight
    FROM country_tags JOIN genre_tags USING (show_id)
    GROUP BY country_name, genre_name
    WINDOW country AS (PARTITION BY country_name)
    QUALIFY count(*) = max(count(*)) OVER country
)
SELECT (row_number() OVER (ORDER BY weight DESC, country_name, top_genre))::INT AS rank, * EXCLUDE (weight)
FROM leaders
QUALIFY rank <= 15
