WITH gaps AS (
  SELECT customer_categorization, value,
         count(*) FILTER (is_target = 'target') OVER whole AS n_target,
         count(*) FILTER (is_target = 'control') OVER whole AS n_control,
         abs(count(*) FILTER (is_target = 'target') OVER so_far * n_control
             - count(*) FILTER (is_target = 'control') OVER so_far * n_target) AS gap
  FROM {{tested_values}} WHERE metric = 'gmv_per_user'
  WINDOW whole AS (PARTITION BY customer_categorization),
         so_far AS (PARTITION BY customer_categorization ORDER BY value)
)
SELECT customer_categorization, n_target, n_control,
       gap / (n_target * n_control) AS ks_stat, value AS at_value,
       1.3581 * sqrt(1 / n_target + 1 / n_control) AS critical_value,
       ks_stat > critical_value AS differs
FROM gaps WHERE n_target > 0 AND n_control > 0
QUALIFY row_number() OVER (PARTITION BY customer_categorization ORDER BY gap DESC, value) = 1
