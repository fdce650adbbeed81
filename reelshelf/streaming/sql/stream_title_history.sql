-- uses: title_history
SELECT * FROM title_history
