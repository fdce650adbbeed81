SELECT 'titles' AS table_name, count(*) AS n_rows FROM titles
UNION ALL SELECT 'genres', count(*) FROM genres
UNION ALL SELECT 'countries', count(*) FROM countries
UNION ALL SELECT 'directors', count(*) FROM directors
UNION ALL SELECT 'actors', count(*) FROM actors
UNION ALL SELECT 'title_genres', count(*) FROM title_genres
UNION ALL SELECT 'title_countries', count(*) FROM title_countries
UNION ALL SELECT 'title_directors', count(*) FROM title_directors
UNION ALL SELECT 'title_cast', count(*) FROM title_cast
