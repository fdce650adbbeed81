-- uses: country_tags, genre_tags
WITH produced AS (
    SELECT *, year_added::BIGINT - release_year AS lag FROM country_tags JOIN titles USING (show_id)
), variety AS (
    SELECT country_name, pow(2, entropy(genre_name)) AS effective_genres
    FROM produced JOIN genre_tags USING (show_id)
    GROUP BY country_name
)
SELECT country_name, count(*) AS n_titles, 100 * count(*) FILTER (type = 'Movie') / count(*) AS movie_share,
    100 * sum((lag <= 1)::INT) / count(lag) AS new_release_share, quantile_cont(lag, 0.5) AS median_add_lag,
    quantile_cont(duration_value, 0.5) FILTER (duration_unit = 'Minutes') AS median_movie_runtime, effective_genres
FROM produced LEFT JOIN variety USING (country_name)
GROUP BY country_name, effective_genres
