SELECT week, ((week - DATE '2024-02-12') // 7 + 1)::INTEGER AS campaign_week,
       mean_target - mean_control AS difference, p_value,
       0.05 / (campaign_week::BIGINT * (campaign_week + 1)) AS level,
       count(*) FILTER (p_value <= level) OVER (ORDER BY week) > 0 AS can_stop
FROM {{cumulative_weekly_effect}}
