WITH added AS (
    SELECT type, date_trunc('month', date_added) AS month FROM titles WHERE date_added IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start FROM added
)
SELECT type, month_start, count(*) FILTER (month = month_start) AS titles_added,
    count(*) FILTER (date_diff('month', month, month_start) BETWEEN 0 AND 11) AS trailing_12_months,
    count(*) FILTER (month <= month_start) AS cumulative_titles
FROM added, calendar
GROUP BY ALL
