-- uses: ranked_names
SELECT rank, name AS genre_name, n_titles FROM ranked_names WHERE dimension = 'genres' AND rank <= 15
