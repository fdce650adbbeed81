-- The main figure of each row of the scorecard and of the standing queries.
-- uses: scorecard_values, content_type_split, rating_distribution, content_by_decade, catalog_growth_by_year
-- uses: content_freshness, top_countries, top_genres, top_directors, top_actors, avg_movie_runtime_by_decade
-- uses: genre_leaders_by_country
SELECT 'kpi_scorecard' AS report, kpi_key AS item, kpi_value AS figure FROM scorecard_values
UNION ALL SELECT 'content_type_split', type, n_titles FROM content_type_split
UNION ALL SELECT 'rating_distribution', rating, n_titles FROM rating_distribution
UNION ALL SELECT 'content_by_decade', decade::TEXT, total FROM content_by_decade
UNION ALL SELECT 'catalog_growth_by_year', year_added::TEXT, cumulative_titles FROM catalog_growth_by_year
UNION ALL SELECT 'content_freshness', freshness_bucket, n_titles FROM content_freshness
UNION ALL SELECT 'top_countries', country_name, n_titles FROM top_countries
UNION ALL SELECT 'top_genres', genre_name, n_titles FROM top_genres
UNION ALL SELECT 'top_directors', director_name, n_titles FROM top_directors
UNION ALL SELECT 'top_actors', actor_name, n_titles FROM top_actors
UNION ALL SELECT 'avg_movie_runtime_by_decade', decade::TEXT, avg_runtime_min FROM avg_movie_runtime_by_decade
UNION ALL SELECT 'genre_leaders_by_country', country_name || '|' || top_genre, n_titles FROM genre_leaders_by_country
