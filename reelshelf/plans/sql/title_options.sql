SELECT title, row_number() OVER (ORDER BY title) AS option_no FROM titles GROUP BY title
