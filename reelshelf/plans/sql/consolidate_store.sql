-- uses: duplicate_titles, consolidated_links
SELECT titles.*,
    coalesce(string_agg(name, ', ' ORDER BY name) FILTER (dimension = 'genres'), '') AS genres,
    coalesce(string_agg(name, ', ' ORDER BY name) FILTER (dimension = 'directors'), '') AS directors,
    coalesce(string_agg(name, ', ' ORDER BY name) FILTER (dimension = 'actors'), '') AS cast_list,
    coalesce(string_agg(name, ', ' ORDER BY name) FILTER (dimension = 'countries'), '') AS countries,
    coalesce(group_size, 1) AS n_copies
FROM titles LEFT JOIN duplicate_titles USING (show_id) LEFT JOIN consolidated_links USING (show_id)
WHERE coalesce(first_show_id, show_id) = show_id
GROUP BY ALL
