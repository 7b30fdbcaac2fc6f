WITH curves AS (
  SELECT customer_categorization, is_target, metric, list(value) AS vs
  FROM {{tested_values}} WHERE metric IN ('gmv_per_user', 'aov', 'items_per_order') GROUP BY ALL
)
SELECT * FROM {{kernel_densities}}
