SELECT column_name, count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
    quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median_value, quantile_cont(v, 0.75) AS q3, max(v)
        AS max_value
FROM unnest(['release_year', 'year_added', 'duration_value']) AS t(column_name)
LEFT JOIN (
    UNPIVOT (SELECT COLUMNS('release_year|year_added|duration_value')::DOUBLE FROM titles)
    ON COLUMNS(*) INTO NAME column_name VALUE v
) USING (column_name)
GROUP BY column_name
