WITH l AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT DISTINCT ON (id, event_date) id, event_date, price FROM menu_prices),
v AS (SELECT l.order_id, l.item_id, l.event_date, l.quantity, l.quantity * p.price AS value FROM l LEFT JOIN p ON p.id = l.item_id AND p.event_date = l.event_date),
n AS (SELECT *, lead(loaded_at) OVER (PARTITION BY id ORDER BY loaded_at) AS later FROM (SELECT DISTINCT * FROM dine_orders)),
m AS (SELECT id, event_date, CAST(date_trunc('month', event_date) AS DATE) AS month_start, loaded_at, later FROM n
      WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
o AS (SELECT * FROM m WHERE CASE WHEN month(event_date) IN (3, 4) THEN later IS NULL
      ELSE loaded_at < month_start + INTERVAL 1 MONTH AND (later IS NULL OR later >= month_start + INTERVAL 1 MONTH) END)
SELECT o.month_start, v.item_id, sum(v.quantity) AS quantity, sum(v.value) AS revenue
FROM v JOIN o ON o.id = v.order_id AND o.event_date = v.event_date GROUP BY ALL
