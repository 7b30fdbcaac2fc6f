-- The sorted target and control values, a and b, of each segment and metric.
SELECT customer_categorization, metric,
       list(value ORDER BY value) FILTER (is_target = 'target' AND value IS NOT NULL) AS a,
       list(value ORDER BY value) FILTER (is_target = 'control' AND value IS NOT NULL) AS b
FROM {{metric_values}} WHERE customer_categorization IS NOT NULL GROUP BY ALL
