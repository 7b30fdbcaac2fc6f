WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY p_value) AS i, count(*) OVER () AS m
  FROM {{lift_verdict}} WHERE p_value IS NOT NULL
)
SELECT customer_categorization, metric, t_stat, p_value,
       least(1, max((m - i + 1) * p_value) OVER (ORDER BY i)) AS p_holm,
       min(m * p_value / i) OVER (ORDER BY i DESC) AS q_value,
       p_holm <= 0.05 AND t_stat > 0 AS lift_holm, q_value <= 0.05 AND t_stat > 0 AS lift_fdr
FROM numbered
