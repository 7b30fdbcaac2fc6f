SELECT customer_id,
       row_number() OVER (
         PARTITION BY customer_id
         ORDER BY count(*) DESC, max(ordered_at)::DATE DESC NULLS LAST, merchant_id
       )::INTEGER AS favourite_no,
       merchant_id, count(*) AS orders, max(ordered_at)::DATE AS last_order_date,
       orders / sum(orders) OVER (PARTITION BY customer_id) AS order_share
FROM {{timed_orders}} WHERE merchant_id IS NOT NULL
GROUP BY customer_id, merchant_id QUALIFY favourite_no <= 3
