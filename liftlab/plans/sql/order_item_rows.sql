WITH lists AS (
  SELECT order_id, json_extract(items, '$[*]') AS elements
  FROM (SELECT order_id, if(json_valid(items), items, NULL) AS items FROM {{latest_orders}})
), elements AS (
  SELECT order_id, unnest(range(len(elements)))::INTEGER AS item_index, unnest(elements) AS item
  FROM lists
)
SELECT order_id, item_index,
       if(json_type(item, '$.name') = 'VARCHAR', item ->> '$.name', NULL) AS item_name,
       try_cast(regexp_extract(item ->> '$.quantity', '^[0-9.eE+-]+$') AS DOUBLE) AS quantity,
       try_cast(regexp_extract(item ->> '$.unit_price', '^[0-9.eE+-]+$') AS DOUBLE) AS unit_price
FROM elements
