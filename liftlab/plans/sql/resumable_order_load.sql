WITH arrivals AS (
  SELECT *, date_trunc('month', received_at)::DATE AS batch_month,
         dense_rank() OVER (
           PARTITION BY order_id
           ORDER BY ordered_at NULLS FIRST, order_total_amount NULLS FIRST, customer_id,
                    merchant_id NULLS FIRST, items NULLS FIRST, order_created_at NULLS FIRST
         ) AS precedence
  FROM {{timed_feed}}
), offers AS (
  SELECT batch_month, max(precedence) AS offered,
         max(offered) OVER (PARTITION BY order_id ORDER BY batch_month
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
  FROM arrivals WHERE customer_id IS NOT NULL GROUP BY order_id, batch_month
), batches AS (
  SELECT batch_month, count(*) AS rows_read, count(*) - count(customer_id) AS rows_without_customer
  FROM arrivals GROUP BY batch_month
)
SELECT batch_month, rows_read, rows_without_customer,
       count(offered) - count(held) AS inserted, count(*) FILTER (offered > held) AS updated,
       sum(inserted) OVER (ORDER BY batch_month)::BIGINT AS table_rows
FROM batches LEFT JOIN offers USING (batch_month) GROUP BY 1, 2, 3
