WITH ceilinged AS (
  SELECT customer_categorization AS grp, metric, is_target, value,
         list_sort(list(value) OVER pooled)[(99 * count(*) OVER pooled + 99) // 100] AS clip_at
  FROM {{tested_values}} WINDOW pooled AS (PARTITION BY customer_categorization, metric)
), samples AS (
  SELECT grp, metric, is_target, least(value, clip_at) AS value FROM ceilinged
), ceilings AS (
  SELECT grp, metric, clip_at, count(*) FILTER (value > clip_at) AS clipped
  FROM ceilinged GROUP BY ALL
)
SELECT grp AS customer_categorization, * EXCLUDE (grp, std_error)
FROM {{student_tests}} JOIN ceilings USING (grp, metric)
