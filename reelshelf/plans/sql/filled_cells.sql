-- The non-null cells of each column before and after cleaning.
-- uses: clean_catalog
SELECT 'raw' AS dataset, * FROM (
    UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (row_no, sent_at))) FROM raw_titles)
    ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_filled
)
UNION ALL
SELECT 'clean', * FROM (
    UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM clean_catalog)
    ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_filled
)
