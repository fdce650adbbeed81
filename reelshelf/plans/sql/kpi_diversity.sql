-- uses: ranked_names, country_tags
WITH shares AS (
    SELECT name, n_titles, n_titles / sum(n_titles) OVER () AS p FROM ranked_names WHERE dimension = 'genres'
), origins AS (
    SELECT count(DISTINCT show_id) AS n_known, count(*) FILTER (country_name = 'United States') AS n_home
    FROM country_tags
)
SELECT count(*) FILTER (name != 'Unknown') AS distinct_genres,
    (SELECT count(*) FROM countries WHERE country_name != 'Unknown') AS distinct_countries,
    exp(-sum(p * ln(p))) AS effective_genres, 100 * max(n_titles) / sum(n_titles) AS top_genre_share,
    (SELECT coalesce(100 * (n_known - n_home) / nullif(n_known, 0), 0) FROM origins) AS international_share
FROM shares
