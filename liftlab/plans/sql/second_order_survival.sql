WITH buyers AS (
  SELECT is_target, list_sort(list(ordered_at::DATE)) AS days
  FROM {{timed_orders}} JOIN {{experiment_units}} USING (customer_id)
  WHERE pre_orders = 0 AND ordered_at < DATE '2024-04-22' GROUP BY customer_id, is_target
), durations AS (
  SELECT is_target, (coalesce(days[2], DATE '2024-04-22') - days[1])::INTEGER AS duration_days,
         sum(count(*)) OVER (PARTITION BY is_target ORDER BY duration_days DESC)::BIGINT AS at_risk,
         count(days[2]) AS repeated, count(*) - repeated AS censored
  FROM buyers GROUP BY 1, 2
)
SELECT *, product(1 - repeated / at_risk) OVER (PARTITION BY is_target ORDER BY duration_days)
  AS survival
FROM durations
