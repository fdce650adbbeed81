-- uses: ranked_names
SELECT rank, name AS country_name, n_titles FROM ranked_names WHERE dimension = 'countries' AND rank <= 15
