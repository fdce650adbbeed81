-- uses: cleaned_rows
WITH judged AS (
    SELECT row_no, unnest([
        CASE WHEN show_id IS NULL THEN 'id_missing' END,
        CASE WHEN show_id IS NOT NULL AND NOT is_first THEN 'id_repeated' END,
        CASE WHEN type IS NULL OR type NOT IN ('Movie', 'TV Show') THEN 'type_invalid' END,
        CASE WHEN title IS NULL THEN 'title_missing' END,
        CASE WHEN release_year IS NULL THEN 'release_year_missing' END,
        CASE WHEN duration_unit IS NULL OR coalesce(duration_value, 0) = 0 THEN 'duration_invalid' END
    ]) AS rule, show_id
    FROM cleaned_rows
    WHERE delivery = 'table'
)
SELECT * FROM judged WHERE rule IS NOT NULL
