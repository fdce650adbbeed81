-- Every delivered row that the store would take, repeats of an id included.
-- uses: cleaned_rows
SELECT show_id, type, title, date_added, year_added, month_added, release_year, rating, duration_value,
    duration_unit, description, row_no AS source_row_no, sent_at
FROM cleaned_rows JOIN (SELECT row_no, sent_at::TIMESTAMP AS sent_at FROM raw_titles) USING (row_no)
WHERE delivery = 'table' AND is_sound AND release_year IS NOT NULL
