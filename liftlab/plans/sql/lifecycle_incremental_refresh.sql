WITH both_inputs AS {{feed_with_delivery}}, earlier AS {{lifecycle_segments}}, later AS (
  WITH order_feed AS (SELECT * FROM both_inputs) SELECT * FROM {{lifecycle_segments}}
)
SELECT coalesce(earlier.customer_id, later.customer_id) AS customer_id,
       coalesce(earlier.week, later.week) AS week,
       CASE WHEN earlier.customer_id IS NULL THEN 'added'
            WHEN later.customer_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       earlier.orders_by_week AS old_orders, later.orders_by_week AS new_orders,
       earlier.customer_categorization AS old_label, later.customer_categorization AS new_label
FROM earlier FULL JOIN later
  ON earlier.customer_id = later.customer_id AND earlier.week IS NOT DISTINCT FROM later.week
WHERE earlier IS DISTINCT FROM later
