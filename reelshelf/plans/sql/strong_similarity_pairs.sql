-- uses: all_cosines
SELECT all_cosines.*, a.type = b.type AS same_type
FROM all_cosines JOIN titles a ON a.show_id = show_id_a JOIN titles b ON b.show_id = show_id_b
WHERE round(similarity, 9) >= 0.8
