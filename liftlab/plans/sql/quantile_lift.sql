SELECT customer_categorization, pct,
       a[(pct * len(a) + 99) // 100] AS value_target,
       b[(pct * len(b) + 99) // 100] AS value_control,
       round(value_target - value_control, 5) AS difference
FROM (SELECT *, unnest([10, 25, 50, 75, 90, 99]) AS pct FROM {{tested_lists}})
WHERE metric = 'gmv_per_user' AND len(a) > 0 AND len(b) > 0
