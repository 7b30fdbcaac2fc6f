SELECT customer_id, is_target, city, unnest(['post_orders', 'post_gmv']) AS metric,
       unnest([post_orders, post_gmv]) AS value, unnest([pre_orders, pre_gmv]) AS baseline
FROM {{experiment_units}}
