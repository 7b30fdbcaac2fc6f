SELECT o.*, deliveries
FROM {{latest_orders}} o
JOIN (SELECT order_id, count(customer_id) AS deliveries FROM order_feed GROUP BY order_id) d
  ON d.order_id IS NOT DISTINCT FROM o.order_id
