WITH samples AS (
  SELECT 0 AS grp, metric, is_target, value
  FROM (VALUES ('post_orders'), ('post_gmv')) metrics(metric)
  LEFT JOIN {{unit_outcomes}} USING (metric)
)
SELECT metric, n_target, n_control, mean_target, mean_control,
       mean_target - mean_control AS difference,
       difference / nullif(mean_control, 0) AS relative_lift,
       difference * n_target AS incremental_total,
       difference - 1.959964 * std_error AS ci_low, difference + 1.959964 * std_error AS ci_high,
       t_stat, p_value
FROM {{student_tests}}
