-- uses: ranked_names
SELECT rank, name AS actor_name, n_titles FROM ranked_names WHERE dimension = 'actors' AND rank <= 15
