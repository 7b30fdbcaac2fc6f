WITH files AS (
  SELECT file_name, count(*) AS line_count,
         count(*) FILTER (regexp_full_match(raw_line, '\s*')) AS skipped
  FROM order_drop_lines GROUP BY file_name
)
SELECT files.file_name, line_count, count(o.file_name) AS accepted,
       line_count - accepted - skipped AS rejected, skipped,
       accepted - count(customer_id) AS without_customer,
       coalesce(sum(order_total_amount), 0) AS amount
FROM files LEFT JOIN {{order_json_ingest}} o ON o.file_name = files.file_name
GROUP BY files.file_name, line_count, skipped
