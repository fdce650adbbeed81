-- uses: search_terms, search_index
WITH kept AS (
    SELECT request_id, term, tf, df, (1 + ln(tf)) * (ln((1 + (SELECT count(*) FROM titles)) / (1 + df)) + 1) AS raw
    FROM search_terms JOIN (SELECT DISTINCT term, df FROM search_index) USING (term)
    WHERE request_id IS NOT NULL
)
SELECT request_id, term, tf, df, raw / sqrt(sum(raw * raw) OVER (PARTITION BY request_id)) AS weight FROM kept
