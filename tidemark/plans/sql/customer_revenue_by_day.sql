WITH o AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM dine_orders) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT DISTINCT ON (id, event_date) id, event_date, price FROM menu_prices),
v AS (SELECT l.order_id, l.event_date, l.quantity * p.price AS value FROM l LEFT JOIN p ON p.id = l.item_id AND p.event_date = l.event_date)
SELECT o.customer_id AS customer_id, sum(v.value) AS revenue, o.event_date
FROM o LEFT JOIN v ON v.order_id = o.id AND v.event_date = o.event_date
WHERE o.event_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY o.customer_id, o.event_date
