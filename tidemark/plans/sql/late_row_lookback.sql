WITH days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
runs AS (SELECT d, CAST(least(d + INTERVAL 2 DAY, DATE '2024-12-31') + INTERVAL 1 DAY AS TIMESTAMP) AS cutoff FROM days),
cand AS (SELECT DISTINCT r.d, r.cutoff, o.id FROM runs r JOIN dine_orders o ON o.event_date = r.d AND o.loaded_at < r.cutoff),
vis AS (
  SELECT c.d, o.* FROM cand c JOIN dine_orders o ON o.id = c.id AND o.loaded_at < c.cutoff
),
latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY d, id ORDER BY loaded_at DESC) AS rn FROM vis) WHERE rn = 1 AND event_date = d),
l AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT DISTINCT ON (id, event_date) id, event_date, price FROM menu_prices),
v AS (SELECT l.order_id, l.event_date, l.quantity * p.price AS value FROM l LEFT JOIN p ON p.id = l.item_id AND p.event_date = l.event_date)
SELECT o.customer_id, sum(v.value) AS revenue, o.event_date
FROM latest o LEFT JOIN v ON v.order_id = o.id AND v.event_date = o.event_date
GROUP BY o.customer_id, o.event_date
