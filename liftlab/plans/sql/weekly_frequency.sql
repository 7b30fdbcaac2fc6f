SELECT week, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       (20 * orders + customers) // (2 * customers) / 10 AS freq
FROM {{timed_orders}} GROUP BY week
