WITH mondays AS (SELECT DATE '2024-01-01' + 7 * range::INTEGER AS as_of FROM range(17)),
moves AS (
  SELECT as_of, status,
         lag(status, 1, 'new') OVER (PARTITION BY customer_id ORDER BY as_of) AS previous_status
  FROM {{customer_statuses}}
)
SELECT as_of, previous_status, status, count(*) AS customers,
       customers / sum(customers) OVER (PARTITION BY as_of, previous_status) AS share
FROM moves WHERE as_of >= DATE '2024-01-08' GROUP BY as_of, previous_status, status
