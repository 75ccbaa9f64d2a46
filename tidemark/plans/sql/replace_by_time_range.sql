SELECT * FROM dine_orders WHERE loaded_at < TIMESTAMP '2024-07-01 00:00:00'
  AND NOT coalesce(event_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30', false)
UNION ALL
SELECT * FROM dine_orders WHERE event_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
