-- uses: incoming_titles
WITH incoming AS (
    SELECT show_id, type, title, date_added, year_added, month_added, release_year, rating, duration_value,
        duration_unit, description
    FROM incoming_titles
), unchanged AS (
    SELECT * FROM incoming INTERSECT SELECT * FROM titles
)
SELECT *, 'kept' AS outcome FROM titles ANTI JOIN incoming USING (show_id)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN titles USING (show_id)
UNION ALL SELECT *, 'unchanged' FROM unchanged
UNION ALL SELECT *, 'updated' FROM incoming SEMI JOIN titles USING (show_id) ANTI JOIN unchanged USING (show_id)
