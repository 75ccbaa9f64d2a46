SELECT id, customer_id, waiter_id, start_ts, CASE WHEN end_ts < start_ts THEN NULL ELSE end_ts END AS end_ts, event_date, loaded_at FROM dine_orders
