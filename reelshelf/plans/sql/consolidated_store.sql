-- The store that consolidating leaves.
-- uses: consolidate_store, stored_names, usual_names, consolidated_links
WITH titles AS (SELECT * EXCLUDE (genres, directors, cast_list, countries, n_copies) FROM consolidate_store),
    named AS (
        SELECT * FROM stored_names LEFT JOIN usual_names USING (dimension, name)
        WHERE coalesce(usual_id, name_id) = name_id
    ),
    genres(genre_id, genre_name) AS (SELECT name_id, name FROM named WHERE dimension = 'genres'),
    countries(country_id, country_name) AS (SELECT name_id, name FROM named WHERE dimension = 'countries'),
    directors(director_id, director_name) AS (SELECT name_id, name FROM named WHERE dimension = 'directors'),
    actors(actor_id, actor_name) AS (SELECT name_id, name FROM named WHERE dimension = 'actors'),
    linked AS (SELECT * FROM consolidated_links),
    title_genres(show_id, genre_id) AS (SELECT show_id, name_id FROM linked WHERE dimension = 'genres'),
    title_countries(show_id, country_id) AS (SELECT show_id, name_id FROM linked WHERE dimension = 'countries'),
    title_directors(show_id, director_id) AS (SELECT show_id, name_id FROM linked WHERE dimension = 'directors'),
    title_cast(show_id, actor_id) AS (SELECT show_id, name_id FROM linked WHERE dimension = 'actors')
