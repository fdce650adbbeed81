-- uses: similarity_index
SELECT DISTINCT term, df, ln((1 + (SELECT count(*) FROM titles)) / (1 + df)) + 1 AS idf FROM similarity_index
