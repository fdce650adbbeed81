-- uses: delivered_states
WITH states AS (
    SELECT *, (type, title, date_added, year_added, month_added, release_year, rating, duration_value, duration_unit,
        description) AS state
    FROM (SELECT * FROM delivered_states UNION ALL BY NAME SELECT * FROM titles)
), openings AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY show_id ORDER BY sent_at NULLS FIRST, source_row_no NULLS FIRST)
)
SELECT show_id, row_number() OVER in_order AS version_no, * EXCLUDE (show_id, sent_at, state), sent_at AS valid_from,
    lead(sent_at) OVER in_order AS valid_to, lead(show_id) OVER in_order IS NULL AS is_current
FROM openings
WINDOW in_order AS (PARTITION BY show_id ORDER BY sent_at NULLS FIRST, source_row_no NULLS FIRST)
