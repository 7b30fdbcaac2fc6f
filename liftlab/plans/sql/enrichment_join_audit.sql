WITH copies AS (
  SELECT order_id, count(*) AS n, sum(order_total_amount) AS amount
  FROM {{enriched_orders}} GROUP BY order_id
)
SELECT week, count(*) AS orders, coalesce(sum(order_total_amount), 0) AS gmv,
       orders - count(*) FILTER (customer_id IN (SELECT customer_id FROM ab_test_ref))
         AS without_assignment,
       orders - count(*) FILTER (customer_id IN (SELECT customer_id FROM consumer))
         AS without_consumer,
       orders - count(*) FILTER (merchant_id IN (SELECT id FROM restaurant)) AS without_restaurant,
       count(*) FILTER (n > 1) AS multiplied,
       sum(n)::BIGINT AS enriched_rows, coalesce(sum(amount), 0) AS enriched_gmv
FROM {{timed_orders}} o JOIN copies ON copies.order_id IS NOT DISTINCT FROM o.order_id
GROUP BY week
