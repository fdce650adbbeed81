-- The delivered names that the store lacks, with the ids they are given.
-- uses: incoming_names, stored_names, stored_links
WITH unseen AS (
    SELECT dimension, name FROM incoming_names EXCEPT SELECT dimension, name FROM stored_names
), in_use AS (
    SELECT dimension, max(name_id) AS last_id
    FROM (SELECT dimension, name_id FROM stored_names UNION ALL SELECT dimension, name_id FROM stored_links)
    GROUP BY dimension
)
SELECT dimension, coalesce(last_id, 0) + row_number() OVER (PARTITION BY dimension ORDER BY name) AS name_id, name
FROM unseen LEFT JOIN in_use USING (dimension)
