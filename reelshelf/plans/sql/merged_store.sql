-- The store that merging the delivery leaves.
-- uses: upsert_titles, stored_names, new_names, merge_names_and_links
WITH titles AS (SELECT * EXCLUDE (outcome) FROM upsert_titles),
    named AS (SELECT * FROM stored_names UNION ALL SELECT * FROM new_names),
    genres(genre_id, genre_name) AS (SELECT name_id, name FROM named WHERE dimension = 'genres'),
    countries(country_id, country_name) AS (SELECT name_id, name FROM named WHERE dimension = 'countries'),
    directors(director_id, director_name) AS (SELECT name_id, name FROM named WHERE dimension = 'directors'),
    actors(actor_id, actor_name) AS (SELECT name_id, name FROM named WHERE dimension = 'actors'),
    linked AS (SELECT * FROM merge_names_and_links),
    title_genres(show_id, genre_id) AS (SELECT show_id, name_id FROM linked WHERE bridge = 'title_genres'),
    title_countries(show_id, country_id) AS (SELECT show_id, name_id FROM linked WHERE bridge = 'title_countries'),
    title_directors(show_id, director_id) AS (SELECT show_id, name_id FROM linked WHERE bridge = 'title_directors'),
    title_cast(show_id, actor_id) AS (SELECT show_id, name_id FROM linked WHERE bridge = 'title_cast')
