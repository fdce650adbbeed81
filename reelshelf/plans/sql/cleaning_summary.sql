-- uses: cleaned_rows
SELECT count(*) AS rows_in,
    count(*) FILTER (NOT is_first) AS repeats_removed,
    count(*) FILTER (is_first AND NOT is_sound) AS rows_quarantined,
    count(*) FILTER (is_first AND is_sound) AS rows_out,
    (SELECT 3 * count(*) - count(director) - count(cast_list) - count(country) FROM raw_titles) AS nulls_before,
    0::BIGINT AS nulls_after,
    count(*) FILTER (is_first AND leaked) AS leaks_repaired,
    count(*) FILTER (is_first AND unrated) AS ratings_filled,
    coalesce(sum(n_unlisted) FILTER (is_first), 0)::BIGINT AS names_filled,
    count(*) FILTER (is_first AND date_added IS NULL) AS dates_missing,
    'duration_unit, duration_value, month_added, primary_country, primary_genre, year_added' AS new_columns
FROM cleaned_rows
WHERE delivery = 'table'
