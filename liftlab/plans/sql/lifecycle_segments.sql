SELECT *, (week - previous_order) / 7 AS week_diff,
       coalesce(
         if(orders_last_week IS NULL, 'new', NULL),
         if(week_diff = 1,
            ['active', 'active', 'active engaged'][least(orders_last_week, 3)],
            NULL),
         if(week_diff > 1,
            ['early churn', 'middle churn', 'late/lost churn'][least(week_diff::BIGINT - 1, 3)],
            NULL),
         'others') AS customer_categorization
FROM (
  SELECT week, customer_id, count(DISTINCT order_id) AS orders_by_week,
         lag(orders_by_week) OVER timeline AS orders_last_week,
         lag(week) OVER timeline AS previous_order
  FROM {{timed_orders}}
  GROUP BY week, customer_id
  WINDOW timeline AS (PARTITION BY customer_id ORDER BY week NULLS FIRST)
)
