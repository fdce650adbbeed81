SELECT release_year - release_year % 10 AS decade, count(*) AS n_movies,
    round(10 * sum(duration_value) / count(duration_value)) / 10 AS avg_runtime_min
FROM titles
WHERE duration_unit = 'Minutes' AND type = 'Movie'
GROUP BY ALL
HAVING n_movies >= 10
