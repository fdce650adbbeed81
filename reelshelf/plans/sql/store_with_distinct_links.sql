-- The given store, with each link once.
-- uses: stored_links
WITH once AS (SELECT DISTINCT dimension, show_id, name_id FROM stored_links),
    title_genres(show_id, genre_id) AS (SELECT show_id, name_id FROM once WHERE dimension = 'genres'),
    title_countries(show_id, country_id) AS (SELECT show_id, name_id FROM once WHERE dimension = 'countries'),
    title_directors(show_id, director_id) AS (SELECT show_id, name_id FROM once WHERE dimension = 'directors'),
    title_cast(show_id, actor_id) AS (SELECT show_id, name_id FROM once WHERE dimension = 'actors')
