WITH curves AS (
  SELECT customer_categorization, metric, is_target, list(value) AS vs
  FROM {{tested_values}}
  WHERE metric = 'gmv_per_user'
    AND value <= CASE customer_categorization WHEN 'new' THEN 100 WHEN 'active' THEN 500 END
  GROUP BY ALL
)
SELECT customer_categorization, is_target, grid_index, x, density,
       if(is_target = 'target', mean_target, mean_control) AS arm_mean, t_stat, p_value,
       if(isfinite(t_stat), printf('t = %.2f, p = %.4f', t_stat, p_value), NULL) AS caption
FROM {{kernel_densities}} JOIN {{lift_verdict}} USING (customer_categorization, metric)
