-- The four name tables as one.
SELECT 'genres' AS dimension, genre_id AS name_id, genre_name AS name FROM genres
UNION ALL SELECT 'countries', country_id, country_name FROM countries
UNION ALL SELECT 'directors', director_id, director_name FROM directors
UNION ALL SELECT 'actors', actor_id, actor_name FROM actors
