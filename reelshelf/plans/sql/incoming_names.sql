-- Each distinct name in each list of an incoming title.
-- uses: incoming_titles
SELECT DISTINCT * FROM (
    SELECT 'listed_in', 'genres', 'title_genres', show_id, unnest(split(listed_in, ', ')) FROM incoming_titles
    UNION ALL SELECT 'country', 'countries', 'title_countries', show_id, unnest(split(country, ', '))
    FROM incoming_titles
    UNION ALL SELECT 'director', 'directors', 'title_directors', show_id, unnest(split(director, ', '))
    FROM incoming_titles
    UNION ALL SELECT 'cast_list', 'actors', 'title_cast', show_id, unnest(split(cast_list, ', ')) FROM incoming_titles
) AS t(field_name, dimension, bridge, show_id, name)
