-- The figures on the scorecard, without their wording.
-- uses: kpi_growth, kpi_freshness, kpi_diversity
WITH counted AS (
    SELECT count(*) AS total_titles, count(*) FILTER (type = 'Movie') AS movies, total_titles - movies AS tv_shows,
        quantile_cont(duration_value, 0.5) FILTER (duration_unit = 'Minutes') AS median_movie_runtime,
        quantile_cont(duration_value, 0.5) FILTER (duration_unit = 'Seasons') AS median_tv_seasons
    FROM titles
)
SELECT *
FROM (
    SELECT COLUMNS(* EXCLUDE (latest_year, start_year, as_of_year))::DOUBLE
    FROM counted, kpi_growth, kpi_freshness, kpi_diversity
) UNPIVOT INCLUDE NULLS (kpi_value FOR kpi_key IN (COLUMNS(*)))
