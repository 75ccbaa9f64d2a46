WITH a AS (SELECT event_date AS day, CAST(sum(quantity) AS BIGINT) AS total_ordered_items FROM order_lines GROUP BY event_date),
b AS (SELECT event_date AS day, count(id) AS total_orders FROM dine_orders GROUP BY event_date),
c AS (SELECT CAST(ts AS DATE) AS day, count(*) AS total_requests FROM request_log GROUP BY CAST(ts AS DATE)),
ab AS (SELECT coalesce(a.day, b.day) AS day, total_ordered_items, total_orders FROM a FULL OUTER JOIN b ON a.day IS NOT DISTINCT FROM b.day)
SELECT coalesce(ab.day, c.day) AS day, total_ordered_items, total_orders, total_requests
FROM ab FULL OUTER JOIN c ON ab.day IS NOT DISTINCT FROM c.day
