-- uses: raw_cells
SELECT timezone('UTC', sent_at)::DATE AS sent_day, count(*) AS n_rows,
    100 * coalesce(sum(n_filled), 0) / (12 * count(*)) AS completeness,
    count(*) FILTER (type IS NULL OR type NOT IN ('Movie', 'TV Show')) AS n_bad_type,
    count(*) FILTER (release_year IS NULL OR release_year NOT BETWEEN 1900 AND 2025) AS n_bad_year,
    count(*) FILTER (regexp_full_match(rating, '[0-9]+[\s\pZ\x0B\x85]*(?i:min)\n?')) AS n_leaked_ratings
FROM raw_titles LEFT JOIN (SELECT row_no, count(*) AS n_filled FROM raw_cells GROUP BY row_no) USING (row_no)
WHERE sent_at IS NOT NULL
GROUP BY sent_day
