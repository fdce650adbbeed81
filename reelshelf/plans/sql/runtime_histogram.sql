-- uses: runtimes
WITH bins AS (
    SELECT lo, span, n_bins, unnest(generate_series(1, n_bins)) AS b
    FROM (
        SELECT min(runtime_min)::BIGINT AS lo, max(runtime_min) - lo AS span, CASE WHEN span > 0 THEN 40 ELSE 1 END
            AS n_bins
        FROM runtimes
    )
)
SELECT b::INT AS bin_no, lo + (b - 1) * span / 40 AS bin_start, lo + b * span / 40 AS bin_end,
    count(*) FILTER (40 * (runtime_min - lo) >= (b - 1) * span AND (40 * (runtime_min - lo) < b * span OR b = n_bins))
        AS n_titles
FROM bins, runtimes
GROUP BY ALL
