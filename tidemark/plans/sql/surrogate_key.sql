SELECT id, loaded_at, md5(concat_ws('|', coalesce(CAST(customer_id AS VARCHAR), '__null__'),
  coalesce(CAST(waiter_id AS VARCHAR), '__null__'), coalesce(strftime(event_date, '%Y-%m-%d'), '__null__'))) AS surrogate_key
FROM dine_orders
