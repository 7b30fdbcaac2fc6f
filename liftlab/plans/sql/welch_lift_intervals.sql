WITH lists AS (SELECT [customer_categorization, metric] AS grp, a, b FROM {{tested_lists}})
SELECT grp[1] AS customer_categorization, grp[2] AS metric, * EXCLUDE (grp) FROM {{welch_tests}}
