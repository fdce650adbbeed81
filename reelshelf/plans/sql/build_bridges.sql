-- uses: incoming_names, build_dimensions
SELECT bridge, show_id, name_id FROM incoming_names JOIN build_dimensions USING (dimension, name)
