-- Every CSV record with its fields and its outcome.
WITH split AS (
    SELECT *, regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,"\r\n][^,\r\n]*|)', 1) AS pieces
    FROM csv_records
), unquoted AS (
    SELECT *, [CASE WHEN p LIKE '"%' THEN replace(p[2:-2], '""', '"') ELSE p END FOR p IN pieces] AS texts
    FROM split
), nulled AS (
    SELECT *, [
        CASE WHEN t NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'NaN', 'nan', 'None') THEN t END
        FOR t IN texts
    ] AS f
    FROM unquoted
)
SELECT record_no, file_name, f[1] AS show_id, f[2] AS type, f[3] AS title, f[4] AS director, f[5] AS cast_list,
    f[6] AS country, f[7] AS date_added, try_cast(f[8] AS INT) AS release_year, f[9] AS rating, f[10] AS duration,
    f[11] AS listed_in, f[12] AS description,
    CASE WHEN record_text = '' OR texts[1] = 'show_id' THEN 'skipped'
         WHEN len(f) > 12 OR array_to_string(pieces, ',') != record_text THEN 'rejected'
         WHEN NOT regexp_full_match(trim(f[8]), '[+-]?[0-9]+') THEN 'rejected'
         WHEN f[8] IS NOT NULL AND try_cast(f[8] AS INT) IS NULL THEN 'rejected'
         ELSE 'accepted' END AS outcome
FROM nulled
