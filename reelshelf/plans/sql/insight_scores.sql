-- The ranked findings, without their wording.
-- uses: insight_metrics, kpi_growth, kpi_freshness, kpi_diversity
WITH rules(rule_no, insight_key, category, metric, base, slope, per_distance, high_from) AS (
    VALUES (1, 'composition', 'Composition', 'movie_share', 45, 0, 2, 60),
        (2, 'growth_peak', 'Growth', 'peak_added', 90, 0, 0, NULL),
        (3, 'growth_cagr', 'Growth', 'additions_cagr', 55, 0.5, 0, 30),
        (4, 'freshness', 'Freshness', 'new_release_share', 40, 0, 1, 50),
        (5, 'geography', 'Geography', 'top_three_share', 12, 1, 0, 50),
        (6, 'international', 'Geography', 'international_share', 40, 0, 1, 50),
        (7, 'genre_leader', 'Genre', 'top_genre_share', 60, 0, 0, NULL),
        (8, 'genre_diversity', 'Genre', 'effective_genres', 52, 0, 0, 15),
        (9, 'ratings', 'Content', 'mature_share', 40, 0, 1, NULL),
        (10, 'runtime_trend', 'Format', 'peak_decade', 48, 0, 0, NULL),
        (11, 'tv_brevity', 'Format', 'one_season_share', -15, 1, 0, NULL)
), metrics AS (
    UNPIVOT (
        SELECT COLUMNS('_share$|^peak_|_cagr$|^effective_')::DOUBLE
        FROM insight_metrics, kpi_growth, kpi_freshness, kpi_diversity
    ) ON COLUMNS(*) INTO NAME metric VALUE x
)
SELECT insight_key, category, x AS metric_value,
    greatest(0, least(100, round_even(base + slope * x + per_distance * abs(x - 50), 0)))::INT AS importance,
    (row_number() OVER (ORDER BY importance DESC, rule_no))::INT AS rank,
    CASE WHEN x >= high_from THEN 'high'
         WHEN (insight_key = 'composition' AND x > 40) OR (insight_key = 'growth_cagr' AND x >= 10) THEN 'middle'
         WHEN high_from IS NOT NULL THEN 'low' END AS verdict
FROM rules JOIN metrics USING (metric)
