-- uses: genre_tags
SELECT genre_name, year_added, count(*) AS titles_added, count(*) FILTER (type = 'Movie') AS movies,
    count(*) FILTER (type != 'Movie') AS tv_shows
FROM titles JOIN genre_tags USING (show_id)
WHERE year_added IS NOT NULL
GROUP BY genre_name, year_added
