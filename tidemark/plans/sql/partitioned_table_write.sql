SELECT event_date, count(*) AS n_rows FROM order_lines GROUP BY event_date
