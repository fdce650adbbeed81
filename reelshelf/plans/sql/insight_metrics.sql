-- uses: catalog_growth_by_year, kpi_growth, ranked_names, avg_movie_runtime_by_decade
WITH shares AS (
    SELECT 100 * sum((type = 'Movie')::INT) / count(*) AS movie_share,
        100 * sum((rating IN ('TV-MA', 'TV-14', 'R', 'NC-17'))::INT) / count(rating) AS mature_share,
        coalesce(100 * count(*) FILTER (duration_unit = 'Seasons' AND duration_value = 1)
            / nullif(count(*) FILTER (duration_unit = 'Seasons'), 0), 0) AS one_season_share
    FROM titles
), peak AS (
    SELECT first(year_added ORDER BY titles_added DESC, year_added) AS peak_year, max(titles_added) AS peak_added
    FROM catalog_growth_by_year
), leaders AS (
    SELECT string_agg(name, ', ' ORDER BY rank) FILTER (rank <= 3) AS top_three_countries,
        100 * sum(n_titles) FILTER (rank <= 3) / sum(n_titles) AS top_three_share
    FROM ranked_names
    WHERE dimension = 'countries'
), decades AS (
    SELECT first(decade ORDER BY avg_runtime_min DESC, decade) FILTER (avg_runtime_min IS NOT NULL) AS peak_decade,
        last(avg_runtime_min ORDER BY decade) < max(avg_runtime_min) AS shrinking
    FROM avg_movie_runtime_by_decade
)
SELECT movie_share, peak_year, peak_added,
    CASE WHEN latest_year <= peak_year THEN 'high'
         WHEN added_latest_year BETWEEN 1 AND peak_added - 1 THEN 'cooled'
         WHEN peak_year IS NOT NULL THEN 'climbing' END AS growth_trend,
    top_three_countries, top_three_share,
    (SELECT name FROM ranked_names WHERE dimension = 'genres' AND rank = 1) AS top_genre,
    mature_share, peak_decade,
    CASE WHEN shrinking THEN 'shorter' WHEN peak_decade IS NOT NULL THEN 'longer' END AS runtime_trend,
    one_season_share
FROM shares, peak, leaders, decades, kpi_growth
