SELECT customer_categorization, is_target, count(*) AS customers,
       count(*) FILTER (customer_id IN (SELECT customer_id FROM consumer)) AS known_customers,
       sum(freq)::BIGINT AS orders, sum(gmv_per_user) AS gmv
FROM {{customer_metrics}} GROUP BY customer_categorization, is_target
