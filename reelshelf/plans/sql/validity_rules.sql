-- uses: clean_catalog
WITH judged AS (
    SELECT 'raw' AS dataset, true AS is_row, type, release_year, rating, NULL AS duration_value FROM raw_titles
    UNION ALL SELECT 'clean', true, type, release_year, rating, duration_value FROM clean_catalog
), counts AS (
    SELECT dataset, count(is_row) AS n_rows,
        count(*) FILTER (type IN ('Movie', 'TV Show')) AS type_in_domain,
        count(*) FILTER (release_year BETWEEN 1900 AND 2025) AS release_year_in_range,
        CASE dataset WHEN 'clean' THEN count(*) FILTER (duration_value > 0) END AS duration_value_positive,
        n_rows - count(*) FILTER (regexp_full_match(rating, '[0-9]+[\s\pZ\x0B\x85]*(?i:min)\n?')) AS rating_not_duration
    FROM unnest(['raw', 'clean']) AS t(dataset) LEFT JOIN judged USING (dataset)
    GROUP BY dataset
)
SELECT dataset, rule, n_passed, round_even(10000 * n_passed / nullif(n_rows, 0), 0) / 100 AS pass_pct
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (dataset, n_rows)) INTO NAME rule VALUE n_passed)
