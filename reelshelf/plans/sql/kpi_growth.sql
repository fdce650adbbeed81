-- uses: catalog_growth_by_year
WITH years AS (
    SELECT max(year_added) - 1 AS latest_year, min(year_added) FILTER (titles_added >= 100) AS start_year
    FROM catalog_growth_by_year
), counts AS (
    SELECT years.*, sum((year_added = latest_year)::INT)::BIGINT AS latest,
        sum((year_added = latest_year - 1)::INT) AS previous, sum((year_added = start_year)::INT) AS at_start
    FROM years LEFT JOIN titles ON true
    GROUP BY ALL
)
SELECT latest_year, latest AS added_latest_year,
    CASE WHEN previous = 0 THEN 0 ELSE 100 * (latest - previous) / previous END AS yoy_growth, start_year,
    CASE WHEN start_year = latest_year THEN 0
         WHEN start_year < latest_year THEN 100 * (pow(latest / at_start, 1 / (latest_year - start_year)) - 1)
    END AS additions_cagr
FROM counts
