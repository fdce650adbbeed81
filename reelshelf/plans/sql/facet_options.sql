-- uses: ranked_names
SELECT 'year_min' AS facet, 1 AS option_no, min(release_year)::TEXT AS option_value FROM titles HAVING count(*) > 0
UNION ALL SELECT 'year_max', 1, max(release_year)::TEXT FROM titles HAVING count(*) > 0
UNION ALL SELECT DISTINCT 'rating', (dense_rank() OVER (ORDER BY rating))::INT, rating FROM titles
WHERE rating IS NOT NULL
UNION ALL SELECT 'genre', (row_number() OVER (ORDER BY name))::INT, name FROM ranked_names WHERE dimension = 'genres'
UNION ALL SELECT 'country', rank, name FROM ranked_names WHERE dimension = 'countries'
