-- uses: genre_tags, catalog_growth_by_year
WITH counts AS (
    SELECT genre_name, y.year_added, y.titles_added AS year_total,
        count(*) FILTER (t.year_added = y.year_added) AS this_year,
        count(*) FILTER (t.year_added = y.year_added - 1) AS last_year,
        count(*) FILTER (t.year_added <= y.year_added) AS cumulative_titles
    FROM genre_tags JOIN titles t USING (show_id), catalog_growth_by_year y
    WHERE t.year_added IS NOT NULL
    GROUP BY ALL
)
SELECT genre_name, year_added, this_year AS titles_added, cumulative_titles, 100 * this_year / year_total
    AS pct_of_year,
    coalesce(100 * (this_year - last_year) / nullif(last_year, 0), 0) AS yoy_growth
FROM counts
