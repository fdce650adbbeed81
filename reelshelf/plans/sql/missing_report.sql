-- uses: profile_raw_catalog
SELECT missing_rank, column_name, n_nulls, null_pct FROM profile_raw_catalog WHERE n_nulls > 0
