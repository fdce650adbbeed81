-- The titles whose length is known in minutes.
SELECT show_id, title, duration_value AS runtime_min FROM titles
WHERE duration_unit = 'Minutes' AND duration_value IS NOT NULL
