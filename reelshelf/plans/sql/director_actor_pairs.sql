-- uses: known_credits
WITH directed AS (
    SELECT show_id, director_name, release_year, count(DISTINCT show_id) OVER (PARTITION BY director_name) AS n_directed
    FROM title_directors JOIN directors USING (director_id) JOIN titles USING (show_id)
    WHERE director_name != 'Unknown'
)
SELECT director_name, actor_name, count(DISTINCT show_id) AS n_titles, min(release_year) AS first_year,
    max(release_year) AS last_year, 100 * n_titles / max(n_directed) AS pct_of_director
FROM directed JOIN known_credits USING (show_id)
GROUP BY director_name, actor_name
HAVING n_titles >= 2
