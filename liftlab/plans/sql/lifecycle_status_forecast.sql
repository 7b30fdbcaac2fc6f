WITH RECURSIVE statuses AS (
  SELECT unnest(['active engaged', 'active', 'early churn', 'middle churn', 'late/lost churn'])
    AS status
), moves AS (
  SELECT previous_status AS origin, status, sum(customers) AS n
  FROM {{weekly_status_flows}} GROUP BY ALL
), chances AS (
  SELECT origin, status,
         coalesce(coalesce(n, 0) / sum(n) OVER (PARTITION BY origin), (origin = status)::INTEGER)
           AS chance
  FROM (SELECT status, unnest((SELECT list(status) FROM statuses)) AS origin FROM statuses)
  LEFT JOIN moves USING (origin, status)
), path AS (
  SELECT 0 AS weeks_ahead, status, count(customer_id)::DOUBLE AS expected_customers
  FROM statuses LEFT JOIN {{churn_watchlist}} USING (status) GROUP BY status
  UNION ALL
  SELECT weeks_ahead + 1, chances.status, sum(expected_customers * chance)
  FROM path JOIN chances ON origin = path.status WHERE weeks_ahead < 12 GROUP BY ALL
)
SELECT * FROM path
