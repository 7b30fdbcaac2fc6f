SELECT o.* EXCLUDE (ordered_at), customer_categorization, is_target, items_tt, price_range
FROM {{timed_orders}} o
LEFT JOIN {{lifecycle_segments}} USING (customer_id, week)
LEFT JOIN {{item_totals}} USING (order_id)
LEFT JOIN (SELECT DISTINCT * FROM ab_test_ref) USING (customer_id)
LEFT JOIN (SELECT DISTINCT * FROM restaurant) ON id = merchant_id
