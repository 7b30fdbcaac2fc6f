SELECT grouping(week) = 0 AS by_week, grouping(customer_categorization) = 0 AS by_segment,
       grouping(is_target) = 0 AS by_arm, week, customer_categorization, is_target,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       sum(order_total_amount) AS gmv, gmv / nullif(orders, 0) AS aov
FROM {{dated_enriched_orders}}
GROUP BY CUBE (week, customer_categorization, is_target) HAVING count(*) > 0
