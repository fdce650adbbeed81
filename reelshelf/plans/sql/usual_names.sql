-- Each variant spelling with the name and id that stand for it.
-- uses: stored_names, name_variants
SELECT variant.dimension, variant.name, min(stored.name_id) AS usual_id, usual_name
FROM name_variants AS variant
JOIN stored_names AS stored ON stored.dimension = variant.dimension AND stored.name = usual_name
GROUP BY ALL
