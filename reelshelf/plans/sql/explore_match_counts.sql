-- uses: explore_matches
SELECT request_id, count(show_id) AS n_matching, (SELECT count(*) FROM titles) AS n_total
FROM saved_requests LEFT JOIN explore_matches USING (request_id)
WHERE page = 'explore'
GROUP BY request_id
