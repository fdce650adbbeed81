SELECT report, item, earlier.figure AS value_before, later.figure AS value_after
FROM {reported_figures over store_with_distinct_links} AS earlier
FULL JOIN {reported_figures over consolidated_store} AS later USING (report, item)
