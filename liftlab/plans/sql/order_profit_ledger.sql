WITH booked AS (
  SELECT order_id, margin_cents FROM order_margins WHERE margin_cents IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY booked_at DESC NULLS LAST, entry_id DESC) = 1
), charges AS (
  SELECT order_id, coupon_cents AS paid FROM {{judged_redemptions}} WHERE charged
)
SELECT order_id, customer_id, ordered_at::DATE AS order_date, margin_cents,
       coalesce(paid, 0) AS coupon_cents, margin_cents - coalesce(paid, 0) AS profit_cents
FROM {{timed_orders}} LEFT JOIN booked USING (order_id) LEFT JOIN charges USING (order_id)
