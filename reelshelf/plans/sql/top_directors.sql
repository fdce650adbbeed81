-- uses: ranked_names
SELECT rank, name AS director_name, n_titles FROM ranked_names WHERE dimension = 'directors' AND rank <= 15
