WITH o AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM dine_orders) WHERE rn = 1),
l AS (SELECT DISTINCT ON (id) * FROM order_lines),
p AS (SELECT DISTINCT ON (id, event_date) id, event_date, price FROM menu_prices),
v AS (SELECT l.order_id, l.event_date, l.quantity * p.price AS value FROM l JOIN p ON p.id = l.item_id AND p.event_date = l.event_date),
m AS (
  SELECT o.customer_id, CAST(date_trunc('month', o.event_date) AS DATE) AS month_start, sum(v.value) AS revenue
  FROM o LEFT JOIN v ON v.order_id = o.id AND v.event_date = o.event_date
  WHERE o.event_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND o.customer_id IS NOT NULL GROUP BY ALL
),
c AS (SELECT customer_id, min(month_start) AS cohort_month FROM m GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS n_customers FROM c GROUP BY cohort_month),
months AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month_start)
SELECT s.cohort_month, months.month_start, n_customers, count(m.customer_id) AS n_active,
  count(m.customer_id) / n_customers AS retention, sum(m.revenue) AS revenue
FROM sizes s JOIN months ON months.month_start >= s.cohort_month
JOIN c ON c.cohort_month = s.cohort_month
LEFT JOIN m ON m.customer_id = c.customer_id AND m.month_start = months.month_start
GROUP BY s.cohort_month, months.month_start, n_customers
