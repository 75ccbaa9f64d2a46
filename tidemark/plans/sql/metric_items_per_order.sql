WITH a AS (SELECT event_date, CAST(sum(quantity) AS BIGINT) AS total_ordered_items FROM order_lines GROUP BY event_date),
b AS (SELECT event_date, count(id) AS total_orders FROM dine_orders GROUP BY event_date)
SELECT coalesce(a.event_date, b.event_date) AS event_date, total_ordered_items, total_orders,
       CASE WHEN total_orders = 0 THEN NULL ELSE total_ordered_items / total_orders END AS items_per_order
FROM a FULL OUTER JOIN b ON a.event_date IS NOT DISTINCT FROM b.event_date
