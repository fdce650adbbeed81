-- Each title id with each of its known country names.
SELECT DISTINCT show_id, country_name FROM title_countries JOIN countries USING (country_id)
WHERE country_name != 'Unknown'
