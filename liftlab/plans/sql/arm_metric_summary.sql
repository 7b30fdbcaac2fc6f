SELECT customer_categorization, is_target, metric,
       count(value) AS n_values, count(*) - count(value) AS n_missing,
       avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, median(value) AS median_value, max(value) AS max_value
FROM {{metric_values}} GROUP BY ALL
