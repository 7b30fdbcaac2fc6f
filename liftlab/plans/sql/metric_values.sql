SELECT customer_categorization, is_target, customer_id, metric, value::DOUBLE AS value
FROM {{customer_metrics}}
UNPIVOT INCLUDE NULLS (value FOR metric IN (
  gmv_per_user, aov, freq, items_per_order, freq_low_price_range, freq_high_price_range))
