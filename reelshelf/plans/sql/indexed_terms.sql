-- Each term of the two indexes when they are fitted afresh.
-- uses: similarity_index, search_index
SELECT 'similarity' AS index_name, term, df, sum(weight) AS weight_sum FROM similarity_index GROUP BY term, df
UNION ALL SELECT 'search', term, df, sum(weight) FROM search_index GROUP BY term, df
