-- Every row of both deliveries after cleaning, with whether it is the first of its id and whether it is sound.
-- uses: white_space, read_catalog_csv
WITH delivered AS (
    SELECT 'table' AS delivery, * EXCLUDE (sent_at) FROM raw_titles
    UNION ALL BY NAME
    SELECT 'csv' AS delivery, record_no AS row_no, * EXCLUDE (record_no, file_name) FROM read_catalog_csv
), trimmed AS (
    SELECT delivery, row_no, release_year, blanks,
        nullif(trim(COLUMNS('^(show_id|type|title|date_added|rating|duration|description)$'), blanks), ''),
        [i FOR i IN [trim(p, blanks) FOR p IN split(director, ',')] IF i != ''] AS director_items,
        [i FOR i IN [trim(p, blanks) FOR p IN split(cast_list, ',')] IF i != ''] AS actor_items,
        [i FOR i IN [trim(p, blanks) FOR p IN split(country, ',')] IF i != ''] AS country_items,
        [i FOR i IN [trim(p, blanks) FOR p IN split(listed_in, ',')] IF i != ''] AS genre_items
    FROM delivered, white_space
), matched AS (
    SELECT *,
        coalesce(regexp_full_match(rating, '[0-9]+[\s\pZ\x0B\x85]*(?i:min)'), false) AS leaked,
        CASE WHEN leaked THEN rating ELSE duration END AS length_text,
        regexp_extract(length_text, '([0-9]+)[\s\pZ\x0B\x85]*([A-Za-z]+)', ['amount', 'unit']) AS length_parts,
        regexp_extract(lower(date_added), '^([a-z]+) +([0-9]{1,2}), +([0-9]{4})$', ['m', 'd', 'y']) AS day_parts
    FROM trimmed
), parsed AS (
    SELECT *, list_position([lower(monthname(make_date(2000, m, 1))) FOR m IN range(1, 13)], day_parts.m) AS month_no,
        try_cast(nullif(day_parts.y, '0000') || '-' || month_no || '-' || day_parts.d AS DATE) AS added_on
    FROM matched
), cleaned AS (
    SELECT delivery, row_no, show_id, type, title,
        coalesce(nullif(array_to_string(director_items, ', '), ''), 'Unknown') AS director,
        coalesce(nullif(array_to_string(actor_items, ', '), ''), 'Unknown') AS cast_list,
        coalesce(nullif(array_to_string(country_items, ', '), ''), 'Unknown') AS country,
        added_on AS date_added, year(added_on)::INT AS year_added, month(added_on)::INT AS month_added, release_year,
        CASE WHEN leaked OR rating IS NULL THEN 'NR' ELSE rating END AS rating,
        length_text AS duration,
        try_cast(length_parts.amount AS INT) AS duration_value,
        CASE WHEN lower(length_parts.unit) = 'min' THEN 'Minutes'
             WHEN lower(length_parts.unit) IN ('season', 'seasons') THEN 'Seasons' END AS duration_unit,
        nullif(array_to_string(genre_items, ', '), '') AS listed_in,
        coalesce(genre_items[1], 'Unknown') AS primary_genre,
        coalesce(country_items[1], 'Unknown') AS primary_country,
        description, leaked, parsed.rating IS NULL AS unrated,
        (director_items[1] IS NULL)::INT + (actor_items[1] IS NULL)::INT + (country_items[1] IS NULL)::INT AS n_unlisted
    FROM parsed
)
SELECT *,
    row_no = min(row_no) OVER (PARTITION BY delivery, show_id) AS is_first,
    coalesce(show_id IS NOT NULL AND title IS NOT NULL AND type IN ('Movie', 'TV Show')
        AND duration_unit IS NOT NULL AND duration_value > 0, false) AS is_sound
FROM cleaned
