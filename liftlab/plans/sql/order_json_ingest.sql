SELECT file_name, line ->> '$.order_id' AS order_id, line ->> '$.customer_id' AS customer_id,
       line ->> '$.merchant_id' AS merchant_id, line ->> '$.order_created_at' AS order_created_at,
       try_cast(line ->> '$.order_total_amount' AS DOUBLE) AS order_total_amount,
       line ->> '$.items' AS items
FROM {{json_object_lines}}
WHERE coalesce(json_type(line, '$.order_total_amount'), 'NULL')
  IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
