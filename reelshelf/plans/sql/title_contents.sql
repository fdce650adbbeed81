-- All that the store says of each id: its row, and each of its names once.
-- uses: stored_links
SELECT show_id, NULL AS dimension, titles::TEXT AS content FROM titles
UNION SELECT show_id, dimension, name FROM stored_links WHERE name IS NOT NULL
