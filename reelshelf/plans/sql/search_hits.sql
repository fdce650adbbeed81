-- Each search request with every title of the wanted type that shares a term with it.
-- uses: vectorize_query, search_index
SELECT request_id, top_n, show_id, sum(query.weight * search_index.weight) AS cosine
FROM vectorize_query query
JOIN search_index USING (term)
JOIN titles USING (show_id)
JOIN saved_requests USING (request_id)
WHERE coalesce(type_filter, 'All') IN ('All', type)
GROUP BY ALL
