-- uses: table_counts, upsert_titles, stored_names, new_names, merge_names_and_links
WITH written AS (
    SELECT 'titles' AS target, false AS orphan FROM upsert_titles
    UNION ALL SELECT dimension, false FROM stored_names
    UNION ALL SELECT dimension, false FROM new_names
    UNION ALL SELECT bridge, name IS NULL OR title IS NULL
    FROM merge_names_and_links LEFT JOIN upsert_titles USING (show_id)
)
SELECT table_name, count(target) AS n_rows, count(*) FILTER (orphan) AS n_orphans
FROM table_counts LEFT JOIN written ON target = table_name
GROUP BY table_name
