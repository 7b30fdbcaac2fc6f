WITH mondays AS (SELECT DATE '2024-04-22' AS as_of)
SELECT * EXCLUDE (as_of) FROM {{customer_statuses}}
