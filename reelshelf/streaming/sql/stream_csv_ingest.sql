-- uses: parsed_records
SELECT file_name, count(*) AS n_records, count(*) FILTER (outcome = 'accepted') AS n_accepted,
    count(*) FILTER (outcome = 'rejected') AS n_rejected, count(*) FILTER (outcome = 'skipped') AS n_skipped,
    count(*) FILTER (outcome = 'accepted' AND date_added IS NULL) AS n_undated
FROM parsed_records
GROUP BY file_name
