-- The two-sided probability of the columns t_stat and dof, by Simpson's rule over the angle
-- atan(t / sqrt(dof)), whose density is proportional to a power of its cosine.
CASE WHEN isinf(t_stat) THEN 0 WHEN t_stat IS NOT NULL THEN greatest(0,
  1 - 2 * exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(pi())
    * atan(abs(t_stat) / sqrt(dof)) / 6000
    * list_sum([
        if(node IN (0, 2000), 1, 2 + 2 * (node % 2))
          * pow(cos(node / 2000 * atan(abs(t_stat) / sqrt(dof))), dof - 1)
        FOR node IN range(2001)]))
END
