WITH matched AS (
  SELECT r.*, o.ordered_at, a.is_target,
         CASE WHEN r.coupon_cents IS NULL OR r.coupon_cents <= 0 THEN 'bad_value'
              WHEN o.order_id IS NULL THEN 'no_order'
              WHEN r.customer_id IS DISTINCT FROM o.customer_id THEN 'wrong_customer' END AS fault
  FROM coupon_redemptions r
  LEFT JOIN {{timed_orders}} o ON o.order_id = r.order_id
  LEFT JOIN {{clean_arms}} a ON a.customer_id = r.customer_id
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, fault ORDER BY redemption_id) AS attempt
  FROM matched
)
SELECT redemption_id, order_id, customer_id, coupon_cents, redeemed_at,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN attempt > 1 THEN 'repeat'
            WHEN ordered_at IS NULL OR ordered_at < DATE '2024-02-12' THEN 'outside_campaign'
            WHEN is_target IS DISTINCT FROM 'target' THEN 'not_target'
            ELSE 'valid' END AS status,
       fault IS NULL AND attempt = 1 AS charged
FROM numbered
