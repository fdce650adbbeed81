-- uses: incoming_titles, title_corpus
WITH compared AS (
    SELECT show_id,
        unnest(['type', 'title', 'date_added', 'release_year', 'rating', 'duration_value', 'duration_unit',
            'description', 'listed_in', 'country', 'director', 'cast_list']) AS field_name,
        unnest([s.type, s.title, s.date_added::TEXT, s.release_year::TEXT, s.rating, s.duration_value::TEXT,
            s.duration_unit, s.description]
            || [nullif(l, '') FOR l IN [s.genres, s.countries, s.directors, s.cast_list]]) AS old_value,
        unnest([i.type, i.title, i.date_added::TEXT, i.release_year::TEXT, i.rating, i.duration_value::TEXT,
            i.duration_unit, i.description]
            || [array_to_string(list_sort(list_distinct(split(l, ', '))), ', ')
                FOR l IN [i.listed_in, i.country, i.director, i.cast_list]]) AS new_value
    FROM title_corpus s JOIN incoming_titles i USING (show_id)
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
