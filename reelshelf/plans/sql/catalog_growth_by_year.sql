WITH years AS (SELECT year_added, count(*) AS titles_added FROM titles GROUP BY ALL HAVING year_added IS NOT NULL)
SELECT *, (SELECT count(*) FROM titles WHERE titles.year_added <= years.year_added) AS cumulative_titles
FROM years
