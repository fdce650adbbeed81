-- uses: raw_columns, raw_cells
WITH seen AS (
    SELECT column_name, count(*) AS n, min(row_no) AS first_row,
        CASE WHEN length(value_text) > 40 THEN left(value_text, 39) || '…' ELSE value_text END AS shown
    FROM raw_cells
    GROUP BY column_name, value_text
), counted AS (
    SELECT column_name, nullif(n_rows, 0) AS whole, coalesce(sum(n), 0)::BIGINT AS n_filled,
        n_rows - n_filled AS n_nulls, count(n) AS n_unique, list(shown ORDER BY first_row)[:3] AS samples
    FROM raw_columns LEFT JOIN seen USING (column_name)
    GROUP BY column_name, n_rows
)
SELECT column_name, CASE column_name WHEN 'release_year' THEN 'int' ELSE 'string' END AS data_type,
    n_filled, n_nulls, round_even(10000 * n_nulls / whole, 0) / 100 AS null_pct,
    n_unique, round_even(10000 * n_unique / whole, 0) / 100 AS unique_pct,
    CASE WHEN n_nulls > 0 THEN row_number() OVER (ORDER BY n_nulls DESC, column_name) END::INT AS missing_rank,
    CASE WHEN n_unique = 0 THEN '(all missing)' ELSE array_to_string(samples, ' · ') END AS sample_values
FROM counted
