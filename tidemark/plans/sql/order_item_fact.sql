WITH o AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM dine_orders) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM order_lines WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
p AS (SELECT DISTINCT ON (id, event_date) id, event_date, price FROM menu_prices)
SELECT l.id AS line_id, l.order_id, o.customer_id, l.item_id, l.quantity, p.price * l.quantity AS order_amount,
       strftime(l.event_date, '%Y-%m-%d') AS order_ds
FROM l JOIN p ON p.id = l.item_id AND p.event_date = l.event_date LEFT JOIN o ON o.id = l.order_id
