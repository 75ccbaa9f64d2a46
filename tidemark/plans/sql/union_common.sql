SELECT id, event_date FROM dine_orders UNION ALL SELECT id, event_date FROM order_lines
