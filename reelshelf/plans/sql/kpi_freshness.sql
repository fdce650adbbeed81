SELECT 100 * sum((lag <= 1)::INT) / count(lag) AS new_release_share, quantile_cont(lag, 0.5) AS median_add_lag,
    max(year_added) AS as_of_year, max(year_added) - quantile_cont(release_year, 0.5) AS median_content_age
FROM (SELECT *, year_added::BIGINT - release_year AS lag FROM titles)
