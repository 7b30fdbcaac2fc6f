WITH both_inputs AS {{feed_with_delivery}}, updated_restaurants AS {{restaurant_upsert}},
earlier AS {{lift_verdict}}, later AS (
  WITH order_feed AS (SELECT * FROM both_inputs),
       restaurant AS (SELECT * EXCLUDE (change) FROM updated_restaurants)
  SELECT * FROM {{lift_verdict}}
)
SELECT coalesce(earlier.customer_categorization, later.customer_categorization)
         AS customer_categorization,
       coalesce(earlier.metric, later.metric) AS metric,
       earlier.t_stat AS old_t_stat, later.t_stat AS new_t_stat,
       earlier.p_value AS old_p_value, later.p_value AS new_p_value,
       earlier.has_lift IS TRUE AS old_has_lift, later.has_lift IS TRUE AS new_has_lift,
       old_has_lift != new_has_lift AS flipped
FROM earlier FULL JOIN later ON earlier.metric = later.metric
  AND earlier.customer_categorization IS NOT DISTINCT FROM later.customer_categorization
