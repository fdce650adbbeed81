SELECT type, count(*) AS n_titles, round(10000 * count(*) / (SELECT count(*) FROM titles)) / 100 AS pct_of_catalog
FROM titles
GROUP BY type
