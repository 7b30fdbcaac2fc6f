WITH events AS (
  SELECT hour(ordered_at)::INTEGER AS grp, customer_id
  FROM {{assigned_orders}} WHERE week >= DATE '2024-02-12'
)
SELECT grp AS order_hour, * EXCLUDE (grp) FROM {{count_lifts}}
