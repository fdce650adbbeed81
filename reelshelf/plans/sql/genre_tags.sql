-- Each title id with each of its genre names.
SELECT DISTINCT show_id, genre_name FROM title_genres JOIN genres USING (genre_id)
