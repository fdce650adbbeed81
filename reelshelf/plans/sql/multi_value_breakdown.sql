-- uses: raw_columns, raw_items
SELECT column_name, count(DISTINCT value_text) AS distinct_individual_values, count(value_text) AS total_mentions
FROM raw_columns LEFT JOIN raw_items USING (column_name)
WHERE is_list
GROUP BY column_name
