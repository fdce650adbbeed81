-- uses: explore_matches, title_corpus
SELECT request_id, show_id, row_number() OVER (PARTITION BY request_id ORDER BY title, show_id) AS list_no,
    title, type, release_year, rating, genres, countries
FROM explore_matches JOIN title_corpus USING (show_id)
