SELECT 'not_null_customer' AS audit_name, true AS blocking, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM dine_orders
UNION ALL SELECT 'not_null_event_date', true, count(*) FILTER (WHERE event_date IS NULL) FROM dine_orders
UNION ALL SELECT 'forall_end_after_start', false, count(*) FILTER (WHERE end_ts < start_ts) FROM dine_orders
UNION ALL SELECT 'unique_id', false, count(*) - count(DISTINCT id) - max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) FROM dine_orders
UNION ALL SELECT 'accepted_range_waiter', false, count(*) FILTER (WHERE waiter_id < 1 OR waiter_id > 150) FROM dine_orders
