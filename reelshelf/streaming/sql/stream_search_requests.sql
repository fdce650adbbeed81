-- uses: search_titles
SELECT request_id, rank, show_id, title, score FROM search_titles
