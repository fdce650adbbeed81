-- uses: stored_links
WITH owned(show_id, facet, facet_value) AS (
    SELECT show_id, 'type', type FROM titles
    UNION SELECT show_id, 'release_year', release_year::TEXT FROM titles
    UNION SELECT show_id, 'rating', rating FROM titles
    UNION SELECT show_id, 'genre', name FROM stored_links WHERE dimension = 'genres'
    UNION SELECT show_id, 'country', name FROM stored_links WHERE dimension = 'countries'
), tagged AS (
    SELECT show_id, type, release_year, rating, row_number() OVER (ORDER BY title, show_id) AS browse_no,
        list(facet_value) FILTER (facet = 'genre') AS own_genres,
        list(facet_value) FILTER (facet = 'country') AS own_countries
    FROM titles JOIN owned USING (show_id)
    WHERE facet_value IS NOT NULL
    GROUP BY show_id, title, type, release_year, rating
), tried AS (
    SELECT request_id, show_id, browse_no, list_distinct([
        if(release_year BETWEEN coalesce(year_from, release_year) AND coalesce(year_to, release_year),
            NULL, 'release_year'),
        if(coalesce(type_filter, 'All') IN ('All', type), NULL, 'type'),
        if(coalesce(len(ratings), 0) = 0 OR (rating IS NOT NULL AND list_contains(ratings, rating)), NULL, 'rating'),
        if(coalesce(len(genre_names), 0) = 0 OR list_has_any(genre_names, own_genres), NULL, 'genre'),
        if(coalesce(len(country_names), 0) = 0 OR list_has_any(country_names, own_countries), NULL, 'country')
    ]) AS failed
    FROM saved_requests, tagged
    WHERE page = 'explore'
)
SELECT request_id, facet, facet_value, count(*) AS n_titles, min(browse_no) AS first_no,
    arg_min(show_id, browse_no) AS first_show_id
FROM tried JOIN owned USING (show_id)
WHERE facet_value IS NOT NULL AND (len(failed) = 0 OR failed = [facet])
GROUP BY ALL
