-- uses: cleaned_rows
SELECT show_id, type, title, date_added, release_year, description,
    coalesce(list_unique(split(listed_in, ', ')), 0)::BIGINT AS n_genres,
    list_unique(split(country, ', '))::BIGINT AS n_countries,
    list_unique(split(director, ', '))::BIGINT AS n_directors,
    list_unique(split(cast_list, ', '))::BIGINT AS n_actors
FROM cleaned_rows
WHERE delivery = 'csv' AND is_first AND is_sound AND release_year IS NOT NULL
