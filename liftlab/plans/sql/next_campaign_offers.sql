WITH earlier AS (
  FROM {{timed_orders}} WHERE ordered_at < DATE '2024-04-22'
), favourites AS (
  SELECT customer_id, merchant_id FROM earlier WHERE merchant_id IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY count(*) DESC, max(ordered_at)::DATE DESC, merchant_id) = 1
), hours AS (
  SELECT customer_id, hour(ordered_at)::INT AS best_hour FROM earlier GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, best_hour) = 1
), histories AS (
  SELECT customer_id, min(ordered_at) >= DATE '2024-04-15' AS is_new,
         (5 - count(order_id) % 5)::INT AS missing
  FROM earlier GROUP BY 1
)
SELECT customer_id, if(is_new, 'new', status) AS segment,
       CASE WHEN is_new THEN 'smaller coupon'
            WHEN status IN ('active', 'active engaged') THEN 'loyalty'
            ELSE 'coupon retest' END AS offer,
       if(offer = 'loyalty', favourites.merchant_id, NULL) AS merchant_id,
       if(offer = 'loyalty', best_hour, NULL) AS send_hour,
       if(offer = 'loyalty', missing, NULL) AS orders_to_reward
FROM {{churn_watchlist}} JOIN histories USING (customer_id) JOIN hours USING (customer_id)
LEFT JOIN favourites USING (customer_id)
