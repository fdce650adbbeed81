-- uses: stored_links
WITH counts AS (
    SELECT dimension, name, count(*) AS n_titles, regexp_replace(lower(name), '[^\pL\pM\pN]', '', 'g') AS letters
    FROM stored_links
    GROUP BY dimension, name
)
SELECT dimension, name, n_titles, first_value(name) OVER (alike ORDER BY n_titles DESC, name) AS usual_name,
    (sum(n_titles) OVER alike)::BIGINT AS n_links_together, count(*) OVER alike AS group_size
FROM counts
WHERE letters != ''
WINDOW alike AS (PARTITION BY dimension, letters)
QUALIFY group_size > 1
