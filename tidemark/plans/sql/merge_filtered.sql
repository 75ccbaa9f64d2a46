WITH firsts AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at) AS rn FROM dine_orders) WHERE rn = 1),
lasts AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM dine_orders) WHERE rn = 1)
SELECT s.* FROM firsts t JOIN lasts s ON s.id = t.id AND t.event_date >= DATE '2024-07-01'
UNION ALL SELECT t.* FROM firsts t WHERE NOT coalesce(t.event_date >= DATE '2024-07-01', false)
UNION ALL SELECT s.* FROM lasts s WHERE s.id IN (SELECT id FROM firsts WHERE NOT coalesce(event_date >= DATE '2024-07-01', false))
