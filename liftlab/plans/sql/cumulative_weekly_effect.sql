WITH samples AS {{cumulative_spend}}
SELECT grp AS week, row_number() OVER (ORDER BY grp)::INTEGER AS week_no,
       n_target, n_control, mean_target, mean_control, t_stat, p_value
FROM {{student_tests}}
