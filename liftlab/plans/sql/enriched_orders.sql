SELECT * EXCLUDE (week) FROM {{dated_enriched_orders}}
