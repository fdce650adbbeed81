-- uses: parsed_records
SELECT * EXCLUDE (outcome) FROM parsed_records WHERE outcome = 'accepted'
