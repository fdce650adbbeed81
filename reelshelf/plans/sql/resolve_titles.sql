-- uses: white_space
WITH needles AS (
    SELECT request_id, blanks, nullif(lower(trim(query_text, blanks)), '') AS needle
    FROM saved_requests, white_space
    WHERE page = 'recommend'
)
SELECT request_id,
    CASE WHEN show_id IS NULL THEN 'none' WHEN lower(trim(title, blanks)) = needle THEN 'exact' ELSE 'substring' END
        AS match_kind,
    show_id, title, type, release_year, description
FROM needles LEFT JOIN titles ON contains(lower(title), needle)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY match_kind, length(show_id), show_id) = 1
