WITH rated AS (SELECT rating FROM titles WHERE rating IS NOT NULL)
SELECT rating, count(*) AS n_titles, round(10000 * count(*) / (SELECT count(*) FROM rated)) / 100 AS pct_of_catalog
FROM rated
GROUP BY rating
