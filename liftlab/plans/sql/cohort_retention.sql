WITH purchases AS {{assigned_orders}}, members AS (
  SELECT customer_id, min(week) AS cohort_week,
         count(*) OVER (PARTITION BY is_target, min(week)) AS cohort_size
  FROM purchases GROUP BY customer_id, is_target
)
SELECT is_target, cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM purchases JOIN members USING (customer_id) GROUP BY 1, 2, 3, 4
