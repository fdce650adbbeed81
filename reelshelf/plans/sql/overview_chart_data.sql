-- uses: content_by_decade, ranked_names
SELECT 'type_split' AS chart, type AS label, 'All' AS series, count(*) AS n_titles FROM titles GROUP BY ALL
UNION ALL SELECT 'added_by_year', year_added::TEXT, type, count(*) FROM titles WHERE year_added IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'decade_by_type', decade::TEXT, 'Movie', movies FROM content_by_decade
UNION ALL SELECT 'decade_by_type', decade::TEXT, 'TV Show', tv_shows FROM content_by_decade
UNION ALL SELECT 'genre', name, 'All', n_titles FROM ranked_names WHERE dimension = 'genres'
UNION ALL SELECT 'country', name, 'All', n_titles FROM ranked_names WHERE dimension = 'countries'
