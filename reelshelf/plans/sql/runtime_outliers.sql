-- uses: runtimes
WITH fences AS (
    SELECT count(*) AS n_movies, quantile_cont(runtime_min, 0.25) AS q1, quantile_cont(runtime_min, 0.5)
        AS median_value,
        quantile_cont(runtime_min, 0.75) AS q3, q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_bound, q3 + 1.5 * iqr
            AS upper_bound,
        min(runtime_min)::DOUBLE AS min_value, max(runtime_min)::DOUBLE AS max_value
    FROM runtimes
)
SELECT * EXCLUDE (min_value, max_value),
    (SELECT count(*) FROM runtimes WHERE runtime_min < lower_bound OR runtime_min > upper_bound) AS n_outliers,
    min_value, max_value
FROM fences
