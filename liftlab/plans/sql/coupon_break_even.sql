WITH lists AS (
  SELECT status AS grp, list(post_gmv) FILTER (is_target = 'target') AS a,
         list(post_gmv) FILTER (is_target = 'control') AS b
  FROM {{units_with_status}} GROUP BY status
)
SELECT grp AS status, coalesce(len(a), 0) AS n_target, coalesce(len(b), 0) AS n_control,
       difference AS extra_gmv, ci_low, ci_high, 0.15 * difference AS break_even_cost,
       if(ci_low > 0, 0.15 * ci_low, 0) AS safe_cost
FROM lists JOIN {{welch_tests}} USING (grp)
