-- uses: table_counts, stored_names, stored_links
WITH chosen AS (
    SELECT * FROM stored_names WHERE (dimension, name) IN (('genres', 'Small-Studio Picks'), ('actors', 'Unknown'))
), deleted AS (
    SELECT 'titles' AS target FROM titles WHERE release_year < 2000
    UNION ALL SELECT dimension FROM chosen
    UNION ALL
    SELECT bridge FROM stored_links LEFT JOIN titles USING (show_id) LEFT JOIN chosen USING (dimension, name_id)
    WHERE release_year < 2000 OR chosen.name IS NOT NULL
)
SELECT table_name, n_rows AS n_before, count(target) AS n_deleted, n_rows - count(target) AS n_after
FROM table_counts LEFT JOIN deleted ON target = table_name
GROUP BY table_name, n_rows
