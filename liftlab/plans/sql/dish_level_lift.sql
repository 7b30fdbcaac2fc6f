WITH events AS (
  SELECT DISTINCT item_name AS grp, customer_id, o.order_id
  FROM {{assigned_orders}} o
  JOIN {{order_item_rows}} i ON i.order_id IS NOT DISTINCT FROM o.order_id
  WHERE week >= DATE '2024-02-12'
)
SELECT grp AS item_name, * EXCLUDE (grp) FROM {{count_lifts}}
