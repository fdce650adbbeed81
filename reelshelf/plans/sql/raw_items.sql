-- The items in the list columns of a delivery.
-- uses: white_space, raw_columns, raw_cells
WITH pieces AS (
    SELECT column_name, trim(unnest(split(value_text, ',')), blanks) AS value_text
    FROM raw_cells JOIN raw_columns USING (column_name), white_space
    WHERE is_list
)
SELECT * FROM pieces WHERE value_text != ''
