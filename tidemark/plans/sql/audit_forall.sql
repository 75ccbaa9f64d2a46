SELECT * FROM dine_orders WHERE NOT (end_ts >= start_ts) OR NOT (customer_id > 0)
