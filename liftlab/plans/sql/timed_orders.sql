SELECT order_id, customer_id, merchant_id, order_created_at, order_total_amount, items,
       ordered_at, week
FROM {{timed_feed}}
WHERE customer_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
  PARTITION BY order_id
  ORDER BY ordered_at DESC NULLS LAST, order_total_amount DESC NULLS LAST, customer_id DESC,
           merchant_id DESC NULLS LAST, items DESC NULLS LAST, order_created_at DESC NULLS LAST)
