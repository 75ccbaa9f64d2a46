WITH o AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM dine_orders) WHERE rn = 1),
l AS (SELECT DISTINCT ON (id) * FROM order_lines),
p AS (SELECT DISTINCT ON (id, event_date) id, event_date, price FROM menu_prices),
v AS (
  SELECT l.order_id, l.event_date, l.quantity * p.price AS prod,
    l.quantity * (SELECT arg_max(q.price, q.event_date) FROM p q WHERE q.id = l.item_id AND q.event_date <= l.event_date AND q.price IS NOT NULL) AS dev
  FROM l LEFT JOIN p ON p.id = l.item_id AND p.event_date = l.event_date
),
r AS (
  SELECT o.customer_id, o.event_date, sum(prod) AS prod, sum(dev) AS dev FROM o LEFT JOIN v ON v.order_id = o.id AND v.event_date = o.event_date
  WHERE o.event_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY ALL
)
SELECT event_date, count(*) AS n_rows, count(*) FILTER (round(prod, 3) IS DISTINCT FROM round(dev, 3)) AS n_changed,
  sum(prod) AS revenue_prod, sum(dev) AS revenue_dev
FROM r GROUP BY event_date
