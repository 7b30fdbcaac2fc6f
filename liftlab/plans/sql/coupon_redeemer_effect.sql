WITH outcomes AS (
  SELECT is_target = 'target' AS treated, unnest(['post_orders', 'post_gmv']) AS metric,
         unnest([post_orders::DOUBLE, post_gmv]) AS y,
         (customer_id IN (SELECT customer_id FROM {{judged_redemptions}}
                          WHERE status IN ('valid', 'not_target')))::INT AS d
  FROM {{experiment_units}}
), means AS (
  SELECT metric, count(*) FILTER (treated) AS n_target, count(*) FILTER (NOT treated) AS n_control,
         avg(d) FILTER (treated) AS uptake_target, avg(d) FILTER (NOT treated) AS uptake_control,
         avg(y) FILTER (treated) - avg(y) FILTER (NOT treated) AS difference
  FROM (VALUES ('post_orders'), ('post_gmv')) AS metrics(metric) LEFT JOIN outcomes USING (metric)
  GROUP BY metric
), effects AS (
  SELECT *, difference / nullif(uptake_target - uptake_control, 0) AS redeemer_effect FROM means
), errors AS (
  SELECT metric,
         sqrt(var_samp(y - redeemer_effect * d) FILTER (treated) / min(n_target)
              + var_samp(y - redeemer_effect * d) FILTER (NOT treated) / min(n_control))
           / abs(min(uptake_target - uptake_control)) AS std_error
  FROM effects JOIN outcomes USING (metric) GROUP BY metric
)
SELECT *, redeemer_effect - 1.959964 * std_error AS ci_low,
       redeemer_effect + 1.959964 * std_error AS ci_high
FROM effects LEFT JOIN errors USING (metric)
