-- uses: catalog_growth_by_year, runtime_outliers
SELECT count(*) AS n_titles, count(*) FILTER (type = 'Movie') AS n_movies, n_titles - n_movies AS n_shows,
    round_even(1000 * n_movies / nullif(n_titles, 0), 0) / 10 AS movie_pct,
    round_even(1000 * n_shows / nullif(n_titles, 0), 0) / 10 AS show_pct,
    (SELECT year_added FROM catalog_growth_by_year ORDER BY titles_added DESC, year_added LIMIT 1) AS peak_year,
    (SELECT median_value FROM runtime_outliers) AS median_runtime,
    (SELECT n_outliers FROM runtime_outliers) AS n_runtime_outliers
FROM titles
