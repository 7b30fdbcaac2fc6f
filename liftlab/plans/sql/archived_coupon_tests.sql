-- The coupon values' verdicts, given the unpacked assignment lists as a relation named archived.
WITH members AS (
  SELECT DISTINCT customer_id, is_target, if(is_target = 'target', coupon_value, NULL) AS coupon
  FROM archived
  WHERE customer_id IS NOT NULL AND (is_target = 'control' OR coupon IS NOT NULL)
), totals AS (
  SELECT m.customer_id, is_target, coupon, count(o.customer_id) AS orders,
         coalesce(sum(order_total_amount), 0) AS gmv
  FROM (SELECT * FROM members QUALIFY count(*) OVER (PARTITION BY customer_id) = 1) m
  LEFT JOIN {{latest_orders}} o ON o.customer_id = m.customer_id
  GROUP BY ALL
), samples AS (
  SELECT grp, is_target, unnest(['orders', 'gmv']) AS metric, unnest([orders, gmv]) AS value
  FROM totals JOIN (SELECT DISTINCT coupon AS grp FROM totals) ON grp = coalesce(coupon, grp)
)
SELECT grp AS coupon_value, * EXCLUDE (grp, std_error) FROM {{student_tests}}
