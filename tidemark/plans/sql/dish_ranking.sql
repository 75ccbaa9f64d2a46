WITH l AS (SELECT DISTINCT * FROM order_lines WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
p AS (SELECT DISTINCT ON (id, event_date) * FROM menu_prices),
s AS (SELECT CAST(date_trunc('month', l.event_date) AS DATE) AS month_start, l.item_id, sum(coalesce(l.quantity, 0)) AS quantity
      FROM l JOIN p ON p.id = l.item_id AND p.event_date = l.event_date GROUP BY ALL),
names AS (SELECT CAST(date_trunc('month', event_date) AS DATE) AS month_start, id AS item_id, name FROM p
          QUALIFY row_number() OVER (PARTITION BY id, date_trunc('month', event_date) ORDER BY event_date DESC) = 1)
SELECT s.month_start, s.item_id, trim(n.name, ' ') AS name, s.quantity,
       rank() OVER (PARTITION BY s.month_start ORDER BY s.quantity DESC) AS sales_rank
FROM s LEFT JOIN names n USING (month_start, item_id)
