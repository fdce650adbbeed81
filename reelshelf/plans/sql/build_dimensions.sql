-- uses: incoming_names
SELECT dimension, name, row_number() OVER (PARTITION BY dimension ORDER BY name) AS name_id
FROM incoming_names
GROUP BY dimension, name
