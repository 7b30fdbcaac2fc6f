-- Every earlier buyer's status on each day of a relation mondays(as_of).
WITH weeks AS (
  SELECT as_of, customer_id, week, count(*) AS n, coalesce(sum(order_total_amount), 0) AS spend
  FROM {{timed_orders}} JOIN mondays ON ordered_at < as_of GROUP BY ALL
)
SELECT as_of, customer_id, max(week) AS last_week, arg_max(n, week) AS orders_in_last_week,
       ((as_of - last_week) // 7)::INTEGER AS weeks_since,
       [if(orders_in_last_week >= 3, 'active engaged', 'active'),
        'early churn', 'middle churn', 'late/lost churn'][least(weeks_since, 4)] AS status,
       weeks_since IN (2, 3) AS at_risk, sum(n)::BIGINT AS orders, sum(spend) AS gmv
FROM weeks GROUP BY as_of, customer_id
