WITH l AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT DISTINCT ON (id, event_date) id, event_date, price FROM menu_prices),
v AS (SELECT l.order_id, l.item_id, l.event_date, l.quantity, l.quantity * p.price AS value FROM l LEFT JOIN p ON p.id = l.item_id AND p.event_date = l.event_date),
n AS (SELECT *, lead(loaded_at) OVER (PARTITION BY id ORDER BY loaded_at) AS later FROM (SELECT DISTINCT * FROM dine_orders)),
seen AS (SELECT * FROM n WHERE loaded_at < event_date + INTERVAL 1 DAY AND (later IS NULL OR later >= event_date + INTERVAL 1 DAY)),
old AS (SELECT o.customer_id, o.event_date, coalesce(sum(v.value), 0) AS rev
        FROM seen o LEFT JOIN v ON v.order_id = o.id AND v.event_date = o.event_date
        WHERE o.customer_id IS NOT NULL AND o.event_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY ALL),
march AS (SELECT o.customer_id, o.event_date, coalesce(sum(v.value), 0) AS rev
          FROM (SELECT * FROM n WHERE later IS NULL) o LEFT JOIN v ON v.order_id = o.id AND v.event_date = o.event_date
          WHERE o.customer_id IS NOT NULL AND o.event_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' GROUP BY ALL),
new AS (SELECT * FROM old WHERE event_date NOT BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' UNION ALL SELECT * FROM march),
both_kinds AS (SELECT 'old' AS kind, * FROM old UNION ALL SELECT 'new', * FROM new),
firsts AS (SELECT kind, customer_id, min(event_date) AS first_day FROM both_kinds GROUP BY ALL),
spine AS (SELECT kind, customer_id, CAST(d AS DATE) AS event_date FROM firsts, range(first_day, DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
totals AS (SELECT s.kind, s.customer_id, s.event_date,
                  sum(coalesce(b.rev, 0)) OVER (PARTITION BY s.kind, s.customer_id ORDER BY s.event_date ROWS UNBOUNDED PRECEDING) AS revenue
           FROM spine s LEFT JOIN both_kinds b USING (kind, customer_id, event_date))
SELECT a.customer_id, a.event_date, a.revenue, b.revenue AS revenue_before
FROM (SELECT * FROM totals WHERE kind = 'new') a LEFT JOIN (SELECT * FROM totals WHERE kind = 'old') b USING (customer_id, event_date)
