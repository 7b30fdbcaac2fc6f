WITH covariates AS (
  SELECT is_target, unnest(['pre_orders', 'pre_gmv', 'tenure_days']) AS covariate,
         unnest([pre_orders, pre_gmv, DATE '2024-02-12' - signup_date]) AS value
  FROM {{experiment_units}}
), sides AS (
  SELECT covariate, if(is_target = 'target', value, NULL) AS a,
         if(is_target = 'control', value, NULL) AS b
  FROM (VALUES ('pre_orders'), ('pre_gmv'), ('tenure_days')) names(covariate)
  LEFT JOIN covariates USING (covariate)
)
SELECT covariate, count(a) AS n_target, count(b) AS n_control,
       avg(a) AS mean_target, avg(b) AS mean_control,
       (avg(a) - avg(b)) / nullif(sqrt((var_samp(a) + var_samp(b)) / 2), 0) AS std_difference,
       coalesce(abs(std_difference) > 0.1, false) AS imbalanced
FROM sides GROUP BY covariate
