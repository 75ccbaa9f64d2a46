WITH p AS (SELECT DISTINCT ON (id, event_date) id, event_date, price FROM menu_prices),
v AS (SELECT l.item_id, l.quantity, l.quantity * p.price AS value FROM order_lines l LEFT JOIN p ON p.id = l.item_id AND p.event_date = l.event_date)
SELECT item_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, sum(value) AS value,
       CASE WHEN coalesce(sum(quantity), 0) = 0 THEN NULL ELSE sum(value) / sum(quantity) END AS value_per_unit
FROM v GROUP BY item_id
