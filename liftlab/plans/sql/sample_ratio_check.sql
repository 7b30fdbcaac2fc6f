WITH sizes AS (
  SELECT if(grouping(city) = 1, 'all', 'city') AS scope, city,
         count(*) FILTER (is_target = 'target') AS n_target, count(*) - n_target AS n_control,
         n_target / nullif(count(*), 0) AS target_share,
         (n_target - n_control) ** 2 / nullif(count(*), 0) AS chi_square,
         sqrt(chi_square) AS z_stat
  FROM {{experiment_units}} GROUP BY ROLLUP (city)
)
SELECT *, coalesce(p_value < 0.001, false) AS mismatch
FROM (SELECT * EXCLUDE (z_stat), {{normal_p_value}} AS p_value FROM sizes)
