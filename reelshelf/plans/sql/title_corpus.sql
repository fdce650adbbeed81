-- uses: stored_links
SELECT titles.*,
    coalesce(string_agg(name, ', ' ORDER BY name) FILTER (dimension = 'genres'), '') AS genres,
    coalesce(string_agg(name, ', ' ORDER BY name) FILTER (dimension = 'directors'), '') AS directors,
    coalesce(string_agg(name, ', ' ORDER BY name) FILTER (dimension = 'actors'), '') AS cast_list,
    coalesce(string_agg(name, ', ' ORDER BY name) FILTER (dimension = 'countries'), '') AS countries
FROM titles LEFT JOIN stored_links USING (show_id)
GROUP BY ALL
