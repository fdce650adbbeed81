WITH widths AS (
    SELECT table_name, count(*)::INT AS n_columns
    FROM information_schema.columns
    WHERE table_name IN ('orders', 'lineitem', 'events')
    GROUP BY table_name
), texts(table_name, cells) AS (
    SELECT 'orders', list_value(*COLUMNS(*)) FROM (SELECT nullif(to_json(COLUMNS(*))::TEXT, 'NaN') FROM orders)
    UNION ALL SELECT 'lineitem', list_value(*COLUMNS(*))
    FROM (SELECT nullif(to_json(COLUMNS(*))::TEXT, 'NaN') FROM lineitem)
    UNION ALL SELECT 'events', list_value(*COLUMNS(*))
    FROM (SELECT nullif(to_json(COLUMNS(*))::TEXT, 'NaN') FROM events)
), counts AS (
    SELECT table_name, count(cells) AS n_rows, n_columns, n_rows - count(DISTINCT cells) AS duplicate_rows,
        coalesce(round_even(10000 * sum(list_count(cells)) / sum(len(cells)), 0), 0) AS complete,
        10000 - coalesce(round_even(10000 * duplicate_rows / nullif(n_rows, 0), 0), 0) AS single
    FROM widths LEFT JOIN texts USING (table_name)
    GROUP BY table_name, n_columns
)
SELECT * EXCLUDE (complete, single), complete / 100 AS completeness, single / 100 AS uniqueness,
    round_even((2 * complete + single) / 3, 0) / 100 AS score,
    CASE WHEN score >= 97 THEN 'A+' WHEN score >= 93 THEN 'A' WHEN score >= 90 THEN 'A-' WHEN score >= 85 THEN 'B'
         WHEN score >= 75 THEN 'C' WHEN score >= 65 THEN 'D' ELSE 'F' END AS grade
FROM counts
