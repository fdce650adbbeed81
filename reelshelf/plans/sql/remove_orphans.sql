-- uses: table_counts, stored_links
WITH orphans AS (
    SELECT bridge FROM stored_links LEFT JOIN titles USING (show_id) WHERE name IS NULL OR title IS NULL
)
SELECT table_name, n_rows AS n_before, count(bridge) AS n_deleted, n_rows - count(bridge) AS n_after
FROM table_counts LEFT JOIN orphans ON bridge = table_name
GROUP BY table_name, n_rows
