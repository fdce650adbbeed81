SELECT release_year - release_year % 10 AS decade, count(*) FILTER (type = 'Movie') AS movies,
    count(*) FILTER (type = 'TV Show') AS tv_shows, count(*) AS total
FROM titles
GROUP BY ALL
