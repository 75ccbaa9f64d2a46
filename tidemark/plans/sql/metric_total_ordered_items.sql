SELECT event_date, CAST(sum(quantity) AS BIGINT) AS total_ordered_items FROM order_lines GROUP BY event_date
