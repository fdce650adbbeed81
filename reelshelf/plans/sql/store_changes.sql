-- uses: title_contents
WITH later AS {title_contents over consolidated_store}, differences AS (
    SELECT *, 'added' AS fate FROM (FROM later EXCEPT FROM title_contents)
    UNION ALL SELECT *, 'removed' FROM (FROM title_contents EXCEPT FROM later)
)
SELECT show_id,
    CASE count(*) FILTER (dimension IS NULL)
        WHEN 0 THEN 'relinked' WHEN 1 THEN min(fate) FILTER (dimension IS NULL) ELSE 'corrected' END AS outcome,
    count(dimension) FILTER (fate = 'added') AS n_gained, count(dimension) FILTER (fate = 'removed') AS n_lost,
    coalesce(string_agg(DISTINCT dimension, ', ' ORDER BY dimension), '') AS lists
FROM differences
GROUP BY show_id
