-- The rows of the clean catalog that the store takes.
-- uses: clean_catalog
SELECT * FROM clean_catalog WHERE release_year IS NOT NULL
