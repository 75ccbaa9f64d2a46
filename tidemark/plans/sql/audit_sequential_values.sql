SELECT id, prv FROM (SELECT id, lag(id) OVER (ORDER BY id) AS prv FROM order_lines) WHERE id <> prv + 1
