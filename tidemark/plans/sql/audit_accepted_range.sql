SELECT * FROM order_lines WHERE quantity < 1 OR quantity > 20
