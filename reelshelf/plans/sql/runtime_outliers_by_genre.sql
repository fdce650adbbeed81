-- uses: runtimes, genre_tags
WITH quartiles AS (
    SELECT genre_name, quantile_cont(runtime_min, 0.25) AS q1, quantile_cont(runtime_min, 0.75) AS q3
    FROM runtimes JOIN genre_tags USING (show_id)
    GROUP BY genre_name
)
SELECT genre_name, show_id, title, runtime_min, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM runtimes JOIN genre_tags USING (show_id) JOIN quartiles USING (genre_name)
WHERE runtime_min < lower_bound OR runtime_min > upper_bound
