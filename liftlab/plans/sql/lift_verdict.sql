WITH samples AS (
  SELECT customer_categorization AS grp, metric, if(grp IS NULL, NULL, is_target) AS is_target,
         value
  FROM {{metric_values}}
)
SELECT grp AS customer_categorization, * EXCLUDE (grp, std_error) FROM {{student_tests}}
