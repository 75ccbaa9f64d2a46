SELECT 1 AS violation FROM menu_prices WHERE id = 5 AND event_date < DATE '2024-02-01' HAVING count(DISTINCT price) <= 1
