WITH weeks AS (SELECT DISTINCT customer_id, week FROM {{timed_orders}} WHERE week IS NOT NULL)
SELECT customer_id, last_week + 7 * (k + 1) AS alert_date, last_week,
       ['early churn', 'middle churn', 'late/lost churn'][k] AS status
FROM (SELECT customer_id, week AS last_week, unnest([1, 2, 3]) AS k FROM weeks) candidate
WHERE alert_date <= (SELECT max(received_at) FROM order_feed)
  AND NOT EXISTS (
    SELECT 1 FROM weeks
    WHERE weeks.customer_id = candidate.customer_id
      AND week > last_week AND week <= last_week + 7 * k)
