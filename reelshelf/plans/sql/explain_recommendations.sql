-- uses: recommend_titles, similarity_index
WITH own AS MATERIALIZED (
    SELECT * FROM recommend_titles JOIN similarity_index USING (show_id)
), shared AS (
    SELECT request_id, own.show_id, own.term, own.weight * seed.weight AS contribution
    FROM own JOIN similarity_index seed ON seed.show_id = seed_show_id AND seed.term = own.term
)
SELECT request_id, show_id,
    (row_number() OVER (PARTITION BY request_id, show_id ORDER BY round(contribution, 9) DESC, term))::INT AS term_rank,
    term, contribution, 100 * contribution / sum(contribution) OVER (PARTITION BY request_id, show_id)
        AS pct_of_similarity
FROM shared
QUALIFY term_rank <= 3
