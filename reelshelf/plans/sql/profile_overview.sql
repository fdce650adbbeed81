SELECT count(*) AS n_rows, 12 AS n_columns,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no, sent_at) FROM raw_titles)) AS duplicate_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT show_id FROM raw_titles)) AS duplicate_show_id
FROM raw_titles
