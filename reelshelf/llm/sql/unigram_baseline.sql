-- DuckDB has no CRC-32, so the ids that are held out come as the view held_out_ids. A space stands for the end.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, doc_id IN (FROM held_out_ids) AS held_out, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') || [' '] AS tokens
    FROM documents
), occurrences AS (SELECT row_no, doc_id, held_out, unnest(tokens) AS token FROM texts
), counts AS (SELECT token, count(*) AS n FROM occurrences WHERE NOT held_out GROUP BY token
), totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (n_distinct + 1)))) AS base_score
FROM occurrences LEFT JOIN counts USING (token), totals
GROUP BY row_no, doc_id, held_out, train_tokens
