-- The verdict for each group of a relation samples(grp, metric, is_target, value).
WITH arms AS (
  SELECT grp, metric,
         list(value::DOUBLE) FILTER (is_target = 'target' AND value IS NOT NULL) AS a,
         list(value::DOUBLE) FILTER (is_target = 'control' AND value IS NOT NULL) AS b
  FROM samples GROUP BY ALL
), moments AS (
  SELECT grp, metric, a, b,
         coalesce(len(a), 0) AS n_target, coalesce(len(b), 0) AS n_control,
         list_avg(a) AS mean_target, list_avg(b) AS mean_control,
         len(a) + len(b) - 2 AS dof,
         sqrt((len(a) * list_var_pop(a) + len(b) * list_var_pop(b)) / nullif(dof, 0)
              * (1 / len(a) + 1 / len(b))) AS std_error
  FROM arms
), statistics AS (
  SELECT * EXCLUDE (a, b),
         CASE WHEN dof IS NULL OR dof = 0 OR list_min(a || b) = list_max(a || b) THEN NULL
              WHEN list_min(a) = list_max(a) AND list_min(b) = list_max(b)
                THEN sign(a[1] - b[1]) * 'inf'::DOUBLE
              ELSE (mean_target - mean_control) / std_error END AS t_stat
  FROM moments
)
SELECT *, coalesce(p_value <= 0.05, false) AS is_significant,
       coalesce(t_stat > 0, false) AS is_positive, is_significant AND is_positive AS has_lift
FROM (SELECT *, {{student_p_value}} AS p_value FROM statistics)
