-- uses: cleaned_rows
SELECT * EXCLUDE (delivery, row_no, leaked, unrated, n_unlisted, is_first, is_sound)
FROM cleaned_rows
WHERE delivery = 'table' AND is_first AND is_sound
