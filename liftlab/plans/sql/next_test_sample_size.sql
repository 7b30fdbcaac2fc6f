SELECT customer_categorization, metric,
       coalesce(len(a), 0) AS n_target, coalesce(len(b), 0) AS n_control,
       list_avg(b) AS mean_control, list_stddev_samp(b) AS std_control,
       ceil(2 * (2.801585 * nullif(std_control, 0) / (0.05 * nullif(mean_control, 0))) ** 2)::BIGINT
         AS needed_per_arm,
       2.801585 * std_control * sqrt(1 / len(a) + 1 / len(b)) AS detectable_difference,
       coalesce(least(n_target, n_control) < needed_per_arm, false) AS underpowered
FROM {{tested_lists}}
