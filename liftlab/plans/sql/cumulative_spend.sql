-- Every assigned customer's campaign spend up to the end of each week that has orders.
WITH purchases AS (SELECT * FROM {{assigned_orders}} WHERE week >= DATE '2024-02-12'),
grid AS (SELECT *, unnest((SELECT list(DISTINCT week) FROM purchases)) AS grp FROM {{clean_arms}})
SELECT grp, 'gmv' AS metric, grid.is_target, grid.customer_id,
       round(coalesce(sum(order_total_amount), 0), 10) AS value
FROM grid LEFT JOIN purchases ON purchases.customer_id = grid.customer_id AND week <= grp
GROUP BY ALL
