WITH firsts AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at) AS rn FROM dine_orders) WHERE rn = 1),
lasts AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM dine_orders) WHERE rn = 1)
, changed AS (SELECT id FROM (SELECT DISTINCT * FROM dine_orders) GROUP BY id HAVING count(*) > 1),
src AS (SELECT * FROM lasts WHERE id IN (SELECT id FROM changed))
SELECT t.id,
  CASE WHEN s.id IS NULL OR s.end_ts IS NULL OR s.waiter_id IS DISTINCT FROM t.waiter_id THEN t.customer_id ELSE s.customer_id END AS customer_id,
  CASE WHEN s.id IS NULL OR s.end_ts IS NULL THEN t.waiter_id ELSE s.waiter_id END AS waiter_id,
  CASE WHEN s.id IS NULL OR s.end_ts IS NULL OR s.waiter_id IS DISTINCT FROM t.waiter_id THEN t.start_ts ELSE s.start_ts END AS start_ts,
  CASE WHEN s.id IS NULL OR s.end_ts IS NULL OR s.waiter_id IS DISTINCT FROM t.waiter_id THEN t.end_ts ELSE s.end_ts END AS end_ts,
  CASE WHEN s.id IS NULL OR s.end_ts IS NULL OR s.waiter_id IS DISTINCT FROM t.waiter_id THEN t.event_date ELSE s.event_date END AS event_date,
  CASE WHEN s.id IS NULL OR s.end_ts IS NULL THEN t.loaded_at ELSE s.loaded_at END AS loaded_at
FROM firsts t LEFT JOIN src s ON s.id = t.id
