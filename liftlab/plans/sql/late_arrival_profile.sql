SELECT received_at::DATE AS received_on, count(*) AS row_count,
       count(*) - count(delay) AS without_time, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 3600) AS over_hour, count(*) FILTER (delay > 86400) AS over_day,
       count(*) FILTER (received_at >= week + 7) AS in_later_week, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(ordered_at)) / 1e6 AS delay FROM {{timed_feed}})
GROUP BY received_on
