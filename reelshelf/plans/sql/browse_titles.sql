-- uses: title_corpus
SELECT show_id, title, type, release_year, rating, genres, countries FROM title_corpus
