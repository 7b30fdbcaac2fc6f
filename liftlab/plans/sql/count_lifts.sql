-- For each group of a relation events(grp, customer_id), the test of events per assigned customer.
WITH grid AS (
  SELECT *, unnest((SELECT list(DISTINCT grp) FROM events WHERE grp IS NOT NULL)) AS grp
  FROM {{clean_arms}}
), samples AS (
  SELECT grp, 'events' AS metric, is_target, coalesce(n, 0) AS value
  FROM grid
  LEFT JOIN (SELECT grp, customer_id, count(*) AS n FROM events GROUP BY ALL)
    USING (grp, customer_id)
), totals AS (
  SELECT grp, sum(if(is_target = 'target', value, 0))::BIGINT AS orders_target,
         sum(if(is_target = 'control', value, 0))::BIGINT AS orders_control
  FROM samples GROUP BY grp
), numbered AS (
  SELECT *, row_number() OVER (ORDER BY p_value NULLS LAST) AS i, count(p_value) OVER () AS m
  FROM {{student_tests}}
)
SELECT grp, orders_target, orders_control, t_stat, p_value,
       min(m * p_value / i) OVER (ORDER BY i DESC) AS q_value,
       coalesce(q_value <= 0.05 AND t_stat > 0, false) AS has_lift
FROM numbered JOIN totals USING (grp)
