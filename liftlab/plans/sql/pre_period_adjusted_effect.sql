WITH sloped AS (
  SELECT metric, is_target, value AS y, baseline - avg(baseline) OVER everyone AS x,
         coalesce(covar_pop(baseline, value) OVER everyone
                  / nullif(var_pop(baseline) OVER everyone, 0), 0) AS theta
  FROM (VALUES ('post_orders'), ('post_gmv')) metrics(metric)
  LEFT JOIN {{unit_outcomes}} USING (metric)
  WINDOW everyone AS (PARTITION BY metric)
), samples AS (
  SELECT 0 AS grp, *, round(y - theta * x, 10) AS value FROM sloped
), gains AS (
  SELECT metric, max(theta) AS theta,
         1 - var_pop(value) / nullif(var_pop(y), 0) AS variance_reduction
  FROM samples GROUP BY metric
)
SELECT metric, theta, n_target, n_control, mean_target, mean_control,
       mean_target - mean_control AS difference, t_stat, p_value, variance_reduction
FROM {{student_tests}} JOIN gains USING (metric)
