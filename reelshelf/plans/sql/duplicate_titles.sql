SELECT show_id, title, type, release_year,
    first_value(show_id) OVER (alike ORDER BY length(show_id), show_id) AS first_show_id,
    count(*) OVER alike AS group_size
FROM (SELECT *, regexp_replace(lower(title), '[^\pL\pM\pN]', '', 'g') AS letters FROM titles)
WHERE letters != ''
WINDOW alike AS (PARTITION BY letters, type, release_year)
QUALIFY group_size > 1
