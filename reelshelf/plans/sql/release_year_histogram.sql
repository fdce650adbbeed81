SELECT release_year, count(show_id) AS n_titles
FROM (SELECT unnest(generate_series(min(release_year), max(release_year)))::INT AS release_year FROM titles)
LEFT JOIN titles USING (release_year)
GROUP BY release_year
