WITH variants AS (
  SELECT * EXCLUDE (origin_platform, received_at), count(*) AS copies
  FROM {{timed_feed}} WHERE order_id IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT *, customer_id IS NOT NULL AND ordered_at = max(ordered_at)
              FILTER (customer_id IS NOT NULL) OVER (PARTITION BY order_id) AS is_newest
  FROM variants
)
SELECT order_id, sum(copies)::BIGINT AS raw_rows, count(*) AS versions,
       count(DISTINCT customer_id) AS customers, count(DISTINCT week) AS weeks,
       min(order_total_amount) AS min_amount, max(order_total_amount) AS max_amount,
       count(*) FILTER (is_newest) > 1 AS newest_is_tied
FROM marked GROUP BY order_id HAVING versions > 1
