WITH slots AS (
  SELECT customer_id, hour(ordered_at)::INTEGER AS h, isodow(ordered_at)::INTEGER AS d,
         count(*) OVER (PARTITION BY customer_id, h) AS in_hour,
         count(*) OVER (PARTITION BY customer_id, d) AS in_weekday
  FROM {{timed_orders}} WHERE ordered_at IS NOT NULL
)
SELECT customer_id, count(*) AS orders,
       first(h ORDER BY in_hour DESC, h) AS best_hour, max(in_hour) / orders AS hour_share,
       first(d ORDER BY in_weekday DESC, d) AS best_weekday,
       max(in_weekday) / orders AS weekday_share
FROM slots GROUP BY customer_id
