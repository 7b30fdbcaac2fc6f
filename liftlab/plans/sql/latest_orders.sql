SELECT * EXCLUDE (ordered_at, week) FROM {{timed_orders}}
