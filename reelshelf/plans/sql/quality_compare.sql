-- uses: quality_report
SELECT metric, max(v) FILTER (dataset = 'raw') AS raw_value, max(v) FILTER (dataset = 'clean') AS clean_value,
    round(clean_value - raw_value, 2) AS lift
FROM (SELECT dataset, COLUMNS(* EXCLUDE (dataset, grade))::DOUBLE FROM quality_report)
UNPIVOT INCLUDE NULLS (v FOR metric IN (COLUMNS(* EXCLUDE (dataset))))
GROUP BY metric
