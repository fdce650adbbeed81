WITH variables(name) AS (
    VALUES ('release_year'), ('year_added'), ('runtime_min')
), measured AS (
    UNPIVOT (SELECT show_id, release_year, year_added, duration_value AS runtime_min FROM titles
        WHERE duration_unit = 'Minutes')
    ON COLUMNS(* EXCLUDE (show_id)) INTO NAME name VALUE v
), paired AS (
    SELECT a.name AS column_a, b.name AS column_b, a.v AS x, b.v AS y FROM measured a JOIN measured b USING (show_id)
)
SELECT column_a, column_b, count(x) AS n_pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 2) + 0 END AS correlation
FROM (SELECT a.name AS column_a, b.name AS column_b FROM variables a, variables b)
LEFT JOIN paired USING (column_a, column_b)
GROUP BY column_a, column_b
