-- uses: filled_cells
SELECT column_name, max(pct) FILTER (dataset = 'raw') AS raw_pct, max(pct) FILTER (dataset = 'clean') AS clean_pct
FROM (SELECT *, round_even(10000 * n_filled / nullif(n_rows, 0), 0) / 100 AS pct FROM filled_cells)
GROUP BY column_name
