WITH profiles AS (
  SELECT customer_id, min(city) AS city, min({{utc_time}})::DATE AS signup_date
  FROM (SELECT *, created_at AS time_text FROM consumer) GROUP BY ALL
), purchases AS (
  SELECT customer_id, ordered_at < DATE '2024-02-12' AS is_before,
         order_total_amount::DECIMAL(38, 10) AS amount
  FROM {{timed_orders}}
)
SELECT customer_id, is_target, city, signup_date,
       count(*) FILTER (is_before) AS pre_orders,
       round(coalesce(sum(amount) FILTER (is_before), 0), 5)::DOUBLE AS pre_gmv,
       count(*) FILTER (NOT is_before) AS post_orders,
       round(coalesce(sum(amount) FILTER (NOT is_before), 0), 5)::DOUBLE AS post_gmv
FROM {{clean_arms}} LEFT JOIN profiles USING (customer_id) LEFT JOIN purchases USING (customer_id)
GROUP BY ALL
