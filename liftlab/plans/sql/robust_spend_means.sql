WITH RECURSIVE spends AS (
  SELECT customer_categorization, is_target, count(*) AS n_values, median(value) AS median_value,
         1.4826 * mad(value) AS spread, list(value) AS vs
  FROM {{tested_values}} WHERE metric = 'gmv_per_user' GROUP BY ALL
), bisection AS (
  SELECT *, median_value AS robust_mean, 0 AS halvings FROM spends
  UNION ALL
  SELECT * EXCLUDE (robust_mean, halvings),
         robust_mean + spread / 2 ** halvings * sign(list_sum(
           [least(greatest(v - robust_mean, -1.345 * spread), 1.345 * spread) FOR v IN vs])),
         halvings + 1
  FROM bisection WHERE halvings < 50
)
SELECT * EXCLUDE (vs, halvings) FROM bisection WHERE halvings = 50
