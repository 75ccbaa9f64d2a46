WITH o AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM dine_orders) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT DISTINCT ON (id, event_date) id, event_date, price FROM menu_prices),
v AS (SELECT l.order_id, l.event_date, l.quantity * p.price AS value FROM l LEFT JOIN p ON p.id = l.item_id AND p.event_date = l.event_date),
daily AS (
  SELECT o.customer_id, o.event_date, coalesce(sum(v.value), 0) AS rev
  FROM o LEFT JOIN v ON v.order_id = o.id AND v.event_date = o.event_date
  WHERE o.customer_id IS NOT NULL AND o.event_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  GROUP BY o.customer_id, o.event_date
),
firsts AS (SELECT customer_id, min(event_date) AS first_day FROM daily GROUP BY customer_id),
spine AS (SELECT customer_id, CAST(d AS DATE) AS event_date FROM firsts, range(first_day, DATE '2025-01-01', INTERVAL 1 DAY) t(d))
SELECT s.customer_id, sum(coalesce(daily.rev, 0)) OVER (PARTITION BY s.customer_id ORDER BY s.event_date ROWS UNBOUNDED PRECEDING) AS revenue, s.event_date
FROM spine s LEFT JOIN daily ON daily.customer_id = s.customer_id AND daily.event_date = s.event_date
