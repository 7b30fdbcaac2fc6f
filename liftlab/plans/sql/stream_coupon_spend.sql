WITH days AS (
  SELECT redeemed_at::DATE AS redeemed_on, count(*) AS redemptions,
         count(*) FILTER (status = 'no_order') AS unmatched,
         count(*) FILTER (r.charged) AS charged,
         sum(if(r.charged, coupon_cents, 0))::BIGINT AS charged_cents,
         sum(if(r.charged AND status != 'valid', coupon_cents, 0))::BIGINT AS leaked_cents
  FROM {{judged_redemptions}} r GROUP BY 1
)
SELECT *, (sum(charged_cents) OVER (ORDER BY redeemed_on))::BIGINT AS cumulative_cents FROM days
