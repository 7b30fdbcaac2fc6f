WITH totals AS (
  SELECT customer_categorization, is_target, customer_id,
         fsum(order_total_amount) AS gmv, fsum(items_tt) AS items,
         count(DISTINCT order_id) AS freq, gmv / nullif(freq, 0) AS per_order,
         count(DISTINCT order_id) FILTER (price_range IN ('1', '2', '3')) AS freq_low_price_range,
         count(DISTINCT order_id) FILTER (price_range IN ('4', '5')) AS freq_high_price_range
  FROM {{enriched_orders}} GROUP BY ALL
)
SELECT customer_categorization, is_target, customer_id,
       coalesce(round(try_cast(gmv AS DECIMAL(38, 10)), 5)::DOUBLE, gmv) AS gmv_per_user,
       coalesce(round(try_cast(per_order AS DECIMAL(38, 10)), 5)::DOUBLE, per_order) AS aov,
       freq,
       round((items / nullif(freq, 0))::DECIMAL(38, 10), 5)::DOUBLE AS items_per_order,
       freq_low_price_range, freq_high_price_range
FROM totals
