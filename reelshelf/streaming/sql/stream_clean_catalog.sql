-- uses: clean_catalog
SELECT * FROM clean_catalog
