WITH both_inputs AS {{feed_with_delivery}}, stored AS {{latest_orders}}, merged AS (
  WITH order_feed AS (SELECT * FROM both_inputs) SELECT * FROM {{latest_orders}}
)
SELECT merged.*,
       CASE WHEN stored.customer_id IS NULL THEN 'inserted'
            WHEN stored IS DISTINCT FROM merged THEN 'updated' ELSE 'unchanged' END AS change
FROM merged LEFT JOIN stored ON stored.order_id IS NOT DISTINCT FROM merged.order_id
