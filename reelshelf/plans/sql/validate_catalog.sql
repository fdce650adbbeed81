-- uses: cleaned_rows
WITH counts AS (
    SELECT count(*) - count(DISTINCT show_id) AS show_id_unique,
        count(*) FILTER (type NOT IN ('Movie', 'TV Show')) AS type_values_valid,
        count(*) FILTER (duration_unit NOT IN ('Minutes', 'Seasons')) AS duration_unit_valid,
        count(*) FILTER (duration_value < 1) AS duration_value_positive,
        count(*) - count(show_id || type || title || director || cast_list || country || rating || duration_value
            || duration_unit || primary_country || primary_genre) AS no_nulls_in_key_columns,
        count(*) FILTER (release_year IS NULL OR release_year NOT BETWEEN 1900 AND 2025) AS release_year_in_range,
        count(*) FILTER (date_added IS NULL) AS date_added_mostly_parsed
    FROM cleaned_rows
    WHERE delivery = 'table' AND is_first
)
SELECT check_name,
    CASE WHEN check_name IN ('release_year_in_range', 'date_added_mostly_parsed') THEN 'soft' ELSE 'critical' END
        AS severity,
    n_violations, n_violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE n_violations)
