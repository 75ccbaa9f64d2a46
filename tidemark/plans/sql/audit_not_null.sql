SELECT * FROM dine_orders WHERE customer_id IS NULL OR waiter_id IS NULL OR event_date IS NULL
