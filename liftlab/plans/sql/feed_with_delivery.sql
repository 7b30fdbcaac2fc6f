SELECT * FROM order_feed UNION ALL BY NAME SELECT * FROM {{order_json_ingest}}
