-- The exact curve of each row of a relation curves whose list column vs holds a sample.
SELECT * EXCLUDE (vs),
       list_avg([exp(-pow((x - v) / bandwidth, 2) / 2) FOR v IN vs])
         / (bandwidth * sqrt(2 * pi())) AS density
FROM (
  SELECT *, list_min(vs) - 3 * bandwidth
            + grid_index * (list_max(vs) - list_min(vs) + 6 * bandwidth) / 199 AS x
  FROM (
    SELECT *, unnest(range(200))::INTEGER AS grid_index, len(vs) AS n_values,
           list_stddev_samp(vs) * pow(len(vs), -0.2) AS bandwidth
    FROM curves WHERE list_min(vs) < list_max(vs)
  )
)
