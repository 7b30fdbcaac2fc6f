SELECT customer_id, row_number() OVER last_five // 5 AS reward_no, order_id,
       ordered_at::DATE AS earned_on,
       coalesce(sum(order_total_amount) OVER last_five, 0) AS cycle_gmv,
       (earned_on - min(ordered_at::DATE) OVER last_five)::INTEGER AS cycle_days
FROM {{timed_orders}} WHERE ordered_at IS NOT NULL AND order_id IS NOT NULL
WINDOW last_five AS (PARTITION BY customer_id ORDER BY ordered_at, order_id ROWS 4 PRECEDING)
QUALIFY row_number() OVER last_five % 5 = 0
