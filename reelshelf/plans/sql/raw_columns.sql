-- The catalog columns of a delivery, with the number of its rows.
SELECT column_name, column_name IN ('director', 'cast_list', 'country', 'listed_in') AS is_list,
    (SELECT count(*) FROM raw_titles) AS n_rows
FROM unnest(['show_id', 'type', 'title', 'director', 'cast_list', 'country', 'date_added', 'release_year', 'rating',
    'duration', 'listed_in', 'description']) AS t(column_name)
