-- Every linked name with its number of links and its rank. Only among genres does the placeholder compete.
-- uses: stored_links
SELECT dimension, (row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, name))::INT AS rank,
    name, count(*) AS n_titles
FROM stored_links
WHERE name IS NOT NULL AND (name != 'Unknown' OR dimension = 'genres')
GROUP BY dimension, name
