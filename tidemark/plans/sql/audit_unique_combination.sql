SELECT id, event_date FROM menu_prices GROUP BY id, event_date HAVING count(*) > 1
