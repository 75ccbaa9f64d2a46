SELECT * FROM (SELECT stddev_samp(quantity) AS stddev_quantity FROM order_lines) WHERE stddev_quantity < 0.5 OR stddev_quantity > 1.0
