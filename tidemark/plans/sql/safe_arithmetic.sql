SELECT id, loaded_at,
  CASE WHEN customer_id IS NULL AND waiter_id IS NULL THEN NULL ELSE coalesce(customer_id, 0) + coalesce(waiter_id, 0) END AS id_sum,
  CASE WHEN end_ts IS NULL AND start_ts IS NULL THEN NULL ELSE coalesce(end_ts, 0) - coalesce(start_ts, 0) END AS span
FROM dine_orders
