SELECT order_id, items_tt
FROM {{latest_orders}}
LEFT JOIN (SELECT order_id, sum(quantity) AS items_tt FROM {{order_item_rows}} GROUP BY ALL)
  USING (order_id)
