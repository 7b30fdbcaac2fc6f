WITH arms AS (
  SELECT status, is_target, count(*) FILTER (post_orders > 0) AS buyers,
         [buyers / count(*), sum(post_orders) / buyers, sum(post_gmv) / sum(post_orders)] AS f
  FROM {{units_with_status}} GROUP BY status, is_target HAVING buyers > 0
), orderings AS (
  SELECT status, t.f AS t, c.f AS c,
         unnest([[1, 2, 3], [1, 3, 2], [2, 1, 3], [2, 3, 1], [3, 1, 2], [3, 2, 1]]) AS turns
  FROM arms t JOIN arms c USING (status) WHERE t.is_target = 'target' AND c.is_target = 'control'
)
SELECT status, ['buyer_share', 'orders_per_buyer', 'order_value'][k] AS factor,
       t[k] AS value_target, c[k] AS value_control,
       avg(list_product([if(turns[i] <= turns[k], t[i], c[i]) FOR i IN [1, 2, 3]])
           - list_product([if(turns[i] < turns[k], t[i], c[i]) FOR i IN [1, 2, 3]]))
         AS contribution
FROM (SELECT *, unnest([1, 2, 3]) AS k FROM orderings) GROUP BY ALL
