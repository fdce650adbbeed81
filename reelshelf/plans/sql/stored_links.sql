-- The four link tables as one, each link with its name if it has one.
-- uses: stored_names
SELECT * FROM (
    SELECT 'listed_in', 'genres', 'title_genres', show_id, genre_id FROM title_genres
    UNION ALL SELECT 'country', 'countries', 'title_countries', show_id, country_id FROM title_countries
    UNION ALL SELECT 'director', 'directors', 'title_directors', show_id, director_id FROM title_directors
    UNION ALL SELECT 'cast_list', 'actors', 'title_cast', show_id, actor_id FROM title_cast
) AS t(field_name, dimension, bridge, show_id, name_id)
LEFT JOIN stored_names USING (dimension, name_id)
