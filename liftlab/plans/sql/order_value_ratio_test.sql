WITH buyers AS (
  SELECT customer_categorization, is_target, freq, coalesce(gmv_per_user, 0) AS gmv,
         sum(gmv) OVER arm / sum(freq) OVER arm AS ratio
  FROM {{customer_metrics}} WHERE freq > 0
  WINDOW arm AS (PARTITION BY customer_categorization, is_target)
), arms AS (
  SELECT customer_categorization, is_target, count(*) AS n, max(ratio) AS arm_ratio,
         var_samp(round(gmv - ratio * freq, 10)) / (n * avg(freq) ** 2) AS noise
  FROM buyers GROUP BY customer_categorization, is_target HAVING n >= 2
), tests AS (
  SELECT customer_categorization, t.n AS n_target, c.n AS n_control,
         t.arm_ratio AS ratio_target, c.arm_ratio AS ratio_control,
         sqrt(t.noise + c.noise) AS std_error,
         (ratio_target - ratio_control) / nullif(std_error, 0) AS z_stat
  FROM arms t JOIN arms c USING (customer_categorization)
  WHERE t.is_target = 'target' AND c.is_target = 'control'
)
SELECT *, {{normal_p_value}} AS p_value FROM tests
