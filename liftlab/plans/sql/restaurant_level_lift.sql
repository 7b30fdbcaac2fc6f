WITH events AS (
  SELECT merchant_id AS grp, customer_id FROM {{assigned_orders}} WHERE week >= DATE '2024-02-12'
)
SELECT grp AS merchant_id, * EXCLUDE (grp) FROM {{count_lifts}}
