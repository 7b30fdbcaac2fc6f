WITH base AS (SELECT customer_id, is_target FROM {{experiment_units}} WHERE pre_orders > 0),
weeks AS (
  SELECT week,
         (SELECT count(*) FROM base WHERE is_target = 'target') AS n_target,
         (SELECT count(*) FROM base WHERE is_target = 'control') AS n_control,
         count(DISTINCT customer_id) FILTER (is_target = 'target') AS retained_target,
         count(DISTINCT customer_id) FILTER (is_target = 'control') AS retained_control
  FROM {{timed_orders}} JOIN base USING (customer_id)
  WHERE week >= DATE '2024-02-12' GROUP BY week
), tests AS (
  SELECT *, retained_target / nullif(n_target, 0) AS rate_target,
         retained_control / nullif(n_control, 0) AS rate_control,
         nullif((retained_target + retained_control) / (n_target + n_control), 1) AS r,
         (rate_target - rate_control) / sqrt(r * (1 - r) * (1 / n_target + 1 / n_control)) AS z_stat
  FROM weeks
)
SELECT * EXCLUDE (r), {{normal_p_value}} AS p_value FROM tests
