-- The non-null cells of a delivery.
UNPIVOT (SELECT row_no, COLUMNS(* EXCLUDE (row_no, sent_at))::TEXT FROM raw_titles)
ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE value_text
