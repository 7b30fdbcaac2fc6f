WITH samples AS (
  SELECT {'segment': customer_categorization, 'split': split} AS grp, metric, value,
         if(sha256('aa:' || customer_id)[split] <= '7', 'target', 'control') AS is_target
  FROM (
    SELECT *, unnest(range(1, 65)) AS split FROM {{metric_values}}
    WHERE is_target = 'control' AND customer_categorization IS NOT NULL
  )
)
SELECT grp.segment AS customer_categorization, metric, count(p_value) AS tests,
       count(*) FILTER (is_significant) AS significant,
       significant / nullif(tests, 0) AS false_positive_rate
FROM {{student_tests}} GROUP BY 1, 2
