WITH counts AS (
  SELECT 'order_feed' AS table_name, count(*) AS total_rows,
         count(*) - count(order_id) AS null_key,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_feed)) AS repeated_row,
         count(order_id) - count(DISTINCT order_id) AS repeated_key,
         count(*) - count(customer_id) AS null_customer, count(*) - count(ordered_at) AS no_time,
         count(*) - count(*) FILTER (order_total_amount >= 0) AS bad_amount,
         count(*) - count(*) FILTER (json_type(if(json_valid(items), items, NULL)) = 'ARRAY')
           AS bad_items
  FROM {{timed_feed}}
  UNION ALL BY NAME
  SELECT 'restaurant' AS table_name, count(*) AS total_rows, count(*) - count(id) AS null_key,
         count(*) - count(DISTINCT restaurant) AS repeated_row,
         count(id) - count(DISTINCT id) AS repeated_key,
         count(*) - count(*) FILTER (price_range IN ('1', '2', '3', '4', '5')) AS bad_price_range
  FROM restaurant
  UNION ALL BY NAME
  SELECT 'consumer' AS table_name, count(*) AS total_rows,
         count(*) - count(customer_id) AS null_key,
         count(*) - count(DISTINCT consumer) AS repeated_row,
         count(customer_id) - count(DISTINCT customer_id) AS repeated_key
  FROM consumer
  UNION ALL BY NAME
  SELECT 'ab_test_ref' AS table_name, count(*) AS total_rows,
         count(*) - count(customer_id) AS null_key,
         count(*) - count(DISTINCT ab_test_ref) AS repeated_row,
         count(customer_id) - count(DISTINCT customer_id) AS repeated_key,
         count(*) - count(*) FILTER (is_target IN ('target', 'control')) AS bad_arm
  FROM ab_test_ref
)
SELECT table_name, check_name, total_rows, failing_rows
FROM counts UNPIVOT (failing_rows FOR check_name IN (COLUMNS(* EXCLUDE (table_name, total_rows))))
