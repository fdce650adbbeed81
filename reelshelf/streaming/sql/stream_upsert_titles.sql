-- uses: cleaned_rows
WITH winners AS (
    SELECT show_id, type, title, date_added, year_added, month_added, release_year, rating, duration_value,
        duration_unit, description, row_no AS source_row_no
    FROM cleaned_rows JOIN (SELECT row_no, sent_at FROM raw_titles) USING (row_no)
    WHERE delivery = 'table' AND is_sound AND release_year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY sent_at DESC NULLS LAST, row_no DESC) = 1
)
SELECT * FROM winners
UNION ALL SELECT *, NULL FROM titles ANTI JOIN winners USING (show_id)
