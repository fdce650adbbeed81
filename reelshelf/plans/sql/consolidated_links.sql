-- The links once duplicate titles and variant names have given way.
-- uses: stored_links, duplicate_titles, usual_names
WITH moved AS (
    SELECT DISTINCT dimension, coalesce(first_show_id, show_id) AS show_id, coalesce(usual_id, name_id) AS name_id,
        coalesce(usual_name, name) AS name, first_show_id IS NOT NULL AS has_absorbed
    FROM stored_links LEFT JOIN usual_names USING (dimension, name) LEFT JOIN duplicate_titles USING (show_id)
)
SELECT dimension, show_id, name_id, name
FROM moved
QUALIFY NOT (has_absorbed AND name IS NOT DISTINCT FROM 'Unknown'
    AND count(*) FILTER (name != 'Unknown') OVER (PARTITION BY dimension, show_id) > 0)
