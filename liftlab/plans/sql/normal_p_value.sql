-- The two-sided normal probability of the column z_stat, by Simpson's rule.
CASE WHEN abs(z_stat) > 10 THEN 0 WHEN z_stat IS NOT NULL THEN greatest(0,
  1 - sqrt(2 / pi()) * abs(z_stat) / 6000 * list_sum([
    if(node IN (0, 2000), 1, 2 + 2 * (node % 2)) * exp(-pow(node / 2000 * z_stat, 2) / 2)
    FOR node IN range(2001)]))
END
