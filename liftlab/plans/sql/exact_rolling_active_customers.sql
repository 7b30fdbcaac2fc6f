WITH days AS (
  SELECT is_target, ordered_at::DATE AS order_date, customer_id FROM {{assigned_orders}}
)
SELECT is_target, dates.order_date,
       count(*) FILTER (days.order_date = dates.order_date) AS orders,
       count(DISTINCT customer_id) FILTER (days.order_date = dates.order_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (days.order_date > dates.order_date - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_28d
FROM (SELECT DISTINCT is_target, order_date FROM days) dates JOIN days USING (is_target)
WHERE days.order_date BETWEEN dates.order_date - 27 AND dates.order_date
GROUP BY ALL
