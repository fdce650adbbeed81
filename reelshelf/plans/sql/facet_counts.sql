-- uses: explore_matches
SELECT request_id, facet, facet_value, count(*) AS n_titles
FROM (
    UNPIVOT (
        SELECT request_id, type, rating, year_added || ' ' || type AS year_type
        FROM explore_matches JOIN titles USING (show_id)
    ) ON type, rating, year_type INTO NAME facet VALUE facet_value
)
GROUP BY ALL
