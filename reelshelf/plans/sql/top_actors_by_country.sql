-- uses: country_tags, known_credits
SELECT country_name,
    (row_number() OVER (PARTITION BY country_name ORDER BY count(DISTINCT show_id) DESC, actor_name))::INT AS rank,
    actor_name, count(DISTINCT show_id) AS n_titles
FROM country_tags JOIN known_credits USING (show_id)
GROUP BY country_name, actor_name
QUALIFY rank <= 15
