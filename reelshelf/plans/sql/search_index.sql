-- uses: search_terms
WITH kept AS (
    SELECT show_id, term, tf, count(*) OVER (PARTITION BY term) AS df,
        (1 + ln(tf)) * (ln((1 + (SELECT count(*) FROM titles)) / (1 + df)) + 1) AS raw
    FROM search_terms
    WHERE show_id IS NOT NULL
    QUALIFY df >= 2
)
SELECT show_id, term, tf, df, raw / sqrt(sum(raw * raw) OVER (PARTITION BY show_id)) AS weight FROM kept
