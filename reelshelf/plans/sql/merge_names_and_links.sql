-- uses: incoming_titles, incoming_names, stored_names, stored_links, new_names
SELECT DISTINCT bridge, show_id, name_id, name, false AS is_new_name
FROM stored_links ANTI JOIN incoming_titles USING (show_id)
UNION ALL
SELECT bridge, show_id, min(name_id), name, false
FROM incoming_names JOIN stored_names USING (dimension, name) GROUP BY ALL
UNION ALL
SELECT bridge, show_id, name_id, name, true FROM incoming_names JOIN new_names USING (dimension, name)
