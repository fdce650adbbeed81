-- uses: stored_links
WITH bridges(bridge, parent) AS (
    VALUES ('title_genres', 'genres'), ('title_countries', 'countries'),
        ('title_directors', 'directors'), ('title_cast', 'actors')
), links AS (
    SELECT * FROM bridges LEFT JOIN stored_links USING (bridge) LEFT JOIN titles USING (show_id)
)
SELECT bridge, 'titles' AS parent, count(show_id) AS n_links, count(show_id) FILTER (title IS NULL) AS n_orphans,
    count(DISTINCT show_id) FILTER (title IS NULL) AS n_missing_keys
FROM links GROUP BY bridge
UNION ALL
SELECT bridge, parent, count(name_id), count(name_id) FILTER (name IS NULL),
    count(DISTINCT name_id) FILTER (name IS NULL)
FROM links GROUP BY bridge, parent
