WITH steps AS (
  SELECT customer_id, is_target, customer_categorization AS to_label,
         lag(customer_categorization) OVER (PARTITION BY customer_id ORDER BY week) AS from_label
  FROM {{lifecycle_segments}} JOIN {{clean_arms}} USING (customer_id) WHERE week IS NOT NULL
)
SELECT is_target, from_label, to_label, count(*) AS transitions,
       count(DISTINCT customer_id) AS customers,
       transitions / sum(transitions) OVER (PARTITION BY is_target, from_label) AS share
FROM steps WHERE from_label IS NOT NULL GROUP BY is_target, from_label, to_label
