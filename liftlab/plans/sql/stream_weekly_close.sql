SELECT week,
       count(DISTINCT order_id) FILTER (received_at < week + 9) AS orders,
       count(DISTINCT customer_id) FILTER (received_at < week + 9) AS customers,
       (20 * orders + customers) // nullif(2 * customers, 0) / 10 AS freq,
       count(*) FILTER (received_at >= week + 9) AS late_rows,
       (SELECT max(received_at) FROM order_feed) >= week + 9 AS closed
FROM {{timed_feed}} WHERE customer_id IS NOT NULL AND week IS NOT NULL GROUP BY week
