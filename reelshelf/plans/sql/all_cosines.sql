-- The cosine of every two titles that share a term.
-- uses: similarity_index
SELECT a.show_id AS show_id_a, b.show_id AS show_id_b, sum(a.weight * b.weight) AS similarity
FROM similarity_index a JOIN similarity_index b ON a.term = b.term AND a.show_id < b.show_id
GROUP BY ALL
