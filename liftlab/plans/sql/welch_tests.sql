-- Welch's test and 95% interval for each row of a relation lists(grp, a, b) of two samples.
WITH RECURSIVE tests AS (
  SELECT grp, list_avg(a) - list_avg(b) AS difference,
         difference / nullif(list_avg(b), 0) AS relative_lift,
         nullif(sqrt(noise_a + noise_b), 0) AS std_error,
         pow(std_error, 4) / (noise_a ** 2 / (len(a) - 1) + noise_b ** 2 / (len(b) - 1)) AS dof,
         difference / std_error AS t_stat
  FROM (
    SELECT *, list_var_samp(a) / len(a) AS noise_a, list_var_samp(b) / len(b) AS noise_b FROM lists
  )
), bisection AS (
  SELECT grp, dof, 8::DOUBLE AS t_stat, 4::DOUBLE AS step FROM tests WHERE dof IS NOT NULL
  UNION ALL
  SELECT grp, dof, t_stat + if({{student_p_value}} > 0.05, step, -step), step / 2
  FROM bisection WHERE step > 1e-11
)
SELECT tests.*, {{student_p_value}} AS p_value,
       difference - t * std_error AS ci_low, difference + t * std_error AS ci_high
FROM tests
LEFT JOIN (SELECT grp, arg_min(t_stat, step) AS t FROM bisection GROUP BY grp) USING (grp)
