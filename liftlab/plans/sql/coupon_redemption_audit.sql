SELECT * EXCLUDE (redeemed_at) FROM {{judged_redemptions}}
