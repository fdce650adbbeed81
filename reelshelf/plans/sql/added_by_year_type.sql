SELECT year_added, count(*) FILTER (type = 'Movie') AS movies, count(*) FILTER (type = 'TV Show') AS tv_shows
FROM titles
GROUP BY ALL
HAVING year_added IS NOT NULL
