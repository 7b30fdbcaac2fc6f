SELECT ordered_at::DATE AS order_date, coalesce(is_target, 'unassigned') AS arm,
       count(*) AS orders, count(DISTINCT customer_id) AS customers,
       coalesce(sum(order_total_amount), 0) AS gmv
FROM {{timed_orders}} LEFT JOIN {{clean_arms}} USING (customer_id) GROUP BY ALL
