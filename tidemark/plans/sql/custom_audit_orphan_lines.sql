SELECT * FROM order_lines l WHERE NOT EXISTS (SELECT 1 FROM dine_orders o WHERE o.id = l.order_id)
