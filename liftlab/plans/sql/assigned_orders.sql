SELECT * FROM {{timed_orders}} JOIN {{clean_arms}} USING (customer_id) WHERE week IS NOT NULL
