WITH listed AS (
  SELECT customer_id, list_has_all(list(is_target), ['target', 'control']) AS in_both_arms,
         count(*) > count(*) FILTER (is_target IN ('target', 'control')) AS has_odd_label,
         count(*) AS assignment_rows
  FROM ab_test_ref WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT listed.*, count(o.customer_id) AS orders, coalesce(sum(order_total_amount), 0) AS gmv
FROM listed LEFT JOIN {{latest_orders}} o ON o.customer_id = listed.customer_id
WHERE in_both_arms OR has_odd_label GROUP BY ALL
