WITH steps AS (
    SELECT 1 + (lag > 1)::INT + (lag > 3)::INT + (lag > 10)::INT AS step, count(*) AS n_titles
    FROM (SELECT year_added::BIGINT - release_year AS lag FROM titles)
    WHERE lag IS NOT NULL
    GROUP BY ALL
)
SELECT ['0-1 yr (new release)', '2-3 yrs', '4-10 yrs', '10+ yrs (catalog / classic)'][step] AS freshness_bucket,
    (row_number() OVER (ORDER BY step))::INT AS bucket_no, n_titles,
    round(10000 * n_titles / sum(n_titles) OVER ()) / 100 AS pct_of_catalog
FROM steps
