-- uses: delivered_states
WITH logged AS (
    SELECT show_id, date_trunc('week', sent_at)::DATE AS week_start,
        dense_rank() OVER (ORDER BY week_start NULLS FIRST) AS batch_no
    FROM delivered_states
), published(version_no, week_start, n_logged) AS (
    SELECT batch_no::INT, week_start, count(*) FROM logged GROUP BY ALL
    UNION ALL SELECT 0, NULL, 0
)
SELECT version_no, week_start,
    CASE WHEN version_no >= count(*) OVER () - 2 THEN 'kept' WHEN version_no = 1 THEN 'held' ELSE 'expired' END
        AS state,
    (SELECT count(*) FROM (SELECT show_id FROM titles UNION SELECT show_id FROM logged WHERE batch_no <= version_no))
        AS n_titles,
    (SELECT count(DISTINCT show_id) FROM logged WHERE batch_no <= version_no) AS n_delivered,
    n_logged
FROM published
