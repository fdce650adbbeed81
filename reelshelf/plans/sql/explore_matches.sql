-- Each saved filter set with each title that passes it.
-- uses: stored_links
WITH tagged AS (
    SELECT titles.*, list(name) FILTER (dimension = 'genres' AND name IS NOT NULL) AS own_genres,
        list(name) FILTER (dimension = 'countries' AND name IS NOT NULL) AS own_countries
    FROM titles LEFT JOIN stored_links USING (show_id)
    GROUP BY ALL
)
SELECT request_id, show_id
FROM saved_requests, tagged
WHERE page = 'explore'
    AND release_year BETWEEN coalesce(year_from, release_year) AND coalesce(year_to, release_year)
    AND coalesce(type_filter, 'All') IN ('All', type)
    AND (coalesce(len(ratings), 0) = 0 OR (rating IS NOT NULL AND list_contains(ratings, rating)))
    AND (coalesce(len(genre_names), 0) = 0 OR list_has_any(genre_names, own_genres))
    AND (coalesce(len(country_names), 0) = 0 OR list_has_any(country_names, own_countries))
