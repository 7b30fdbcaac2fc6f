WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY customer_categorization, metric, value) AS ties,
         rank() OVER (PARTITION BY customer_categorization, metric ORDER BY value) AS first_rank
  FROM {{tested_values}} WHERE metric IN ('gmv_per_user', 'freq')
), tests AS (
  SELECT customer_categorization, metric,
         count(*) FILTER (is_target = 'target') AS n_target, count(*) - n_target AS n_control,
         sum(first_rank + (ties - 1) / 2) FILTER (is_target = 'target')
           - n_target * (n_target + 1) / 2 AS u_stat,
         u_stat / (n_target * n_control) AS win_rate,
         CASE WHEN min(value) < max(value) THEN (u_stat - n_target * n_control / 2) / sqrt(
           n_target * n_control / 12
           * (count(*) + 1 - sum(ties * ties - 1) / (count(*) * (count(*) - 1)))) END AS z_stat
  FROM ranked GROUP BY customer_categorization, metric HAVING n_target > 0 AND n_control > 0
)
SELECT *, {{normal_p_value}} AS p_value FROM tests
