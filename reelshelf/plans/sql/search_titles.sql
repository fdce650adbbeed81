-- uses: search_hits, title_corpus
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY round(cosine, 9) DESC, show_id))::INT AS rank,
    show_id, title, type, release_year, genres, round(cosine, 3) AS score
FROM search_hits JOIN title_corpus USING (show_id)
QUALIFY rank <= coalesce(top_n, 10)
