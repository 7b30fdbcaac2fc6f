WITH samples AS (
  SELECT city AS grp, metric, if(city IS NULL, NULL, is_target) AS is_target, value
  FROM {{unit_outcomes}}
)
SELECT grp AS city, * EXCLUDE (grp, std_error) FROM {{student_tests}}
