SELECT * EXCLUDE (time_text), date_trunc('week', ordered_at)::DATE AS week
FROM (
  SELECT *, {{utc_time}} AS ordered_at
  FROM (SELECT *, order_created_at AS time_text FROM order_feed)
)
