SELECT * FROM {{metric_values}}
WHERE customer_categorization IS NOT NULL AND is_target IN ('target', 'control')
  AND value IS NOT NULL
