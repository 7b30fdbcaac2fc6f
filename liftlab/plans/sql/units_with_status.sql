WITH mondays AS (SELECT DATE '2024-02-12' AS as_of)
SELECT units.*, coalesce(status, 'new') AS status
FROM {{experiment_units}} units LEFT JOIN {{customer_statuses}} USING (customer_id)
