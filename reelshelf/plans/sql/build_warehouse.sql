-- uses: table_counts, incoming_titles, build_dimensions, build_bridges
WITH written AS (
    SELECT 'titles' AS target FROM incoming_titles
    UNION ALL SELECT dimension FROM build_dimensions
    UNION ALL SELECT bridge FROM build_bridges
)
SELECT table_name, count(target) AS n_rows, 0::BIGINT AS n_orphans
FROM table_counts LEFT JOIN written ON target = table_name
GROUP BY table_name
