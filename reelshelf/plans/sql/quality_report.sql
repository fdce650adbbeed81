-- Figures are kept in whole hundredths of a percent, so that halves are exact.
-- uses: clean_catalog, filled_cells, validity_rules, profile_overview
WITH sizes AS (
    SELECT dataset, n_rows, count(*)::INT AS n_columns,
        coalesce(round_even(10000 * sum(n_filled) / nullif(sum(n_rows), 0), 0), 0) AS complete
    FROM filled_cells
    GROUP BY dataset, n_rows
), figures AS (
    SELECT sizes.*,
        CASE WHEN dataset = 'raw' AND sizes.n_rows > 0
             THEN round_even(10000 * duplicate_rows / sizes.n_rows, 0) ELSE 0 END AS repeated,
        (SELECT round_even(avg(round(100 * pass_pct)), 0) FROM validity_rules v WHERE v.dataset = sizes.dataset)
            AS valid,
        CASE dataset WHEN 'clean' THEN (
            SELECT round_even(10000 * count_if((type = 'Movie') = (duration_unit = 'Minutes')) / nullif(count(*), 0), 0)
            FROM clean_catalog
        ) END AS consistent
    FROM sizes, profile_overview
)
SELECT dataset, n_rows, n_columns, (10000 - complete) / 100 AS missing_cells_pct, repeated / 100 AS duplicate_pct,
    complete / 100 AS completeness, valid / 100 AS validity, (10000 - repeated) / 100 AS uniqueness,
    consistent / 100 AS consistency,
    round_even((4 * complete + coalesce(3 * valid, 0) + 2 * (10000 - repeated) + coalesce(consistent, 0))
        / (6 + 3 * (valid IS NOT NULL)::INT + (consistent IS NOT NULL)::INT), 0) / 100 AS score,
    CASE WHEN score >= 97 THEN 'A+' WHEN score >= 93 THEN 'A' WHEN score >= 90 THEN 'A-' WHEN score >= 85 THEN 'B'
         WHEN score >= 75 THEN 'C' WHEN score >= 65 THEN 'D' ELSE 'F' END AS grade
FROM figures
