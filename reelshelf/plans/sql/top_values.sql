-- uses: raw_columns, raw_cells, raw_items
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text))::INT AS rank,
    value_text, count(*) AS n_mentions
FROM (
    SELECT column_name, value_text FROM raw_cells JOIN raw_columns USING (column_name) WHERE NOT is_list
    UNION ALL SELECT * FROM raw_items
)
GROUP BY column_name, value_text
QUALIFY rank <= 10
