WITH mondays AS (SELECT DATE '2024-02-12' AS as_of), samples AS (
  SELECT coalesce(status, 'new') AS grp, metric, is_target, value
  FROM {{unit_outcomes}} LEFT JOIN {{customer_statuses}} USING (customer_id)
)
SELECT grp AS status, * EXCLUDE (grp, std_error) FROM {{student_tests}}
