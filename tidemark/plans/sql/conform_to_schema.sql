SELECT id, order_id, CAST(item_id AS INTEGER) AS item_id, CAST(quantity AS BIGINT) AS quantity, event_date, CAST(NULL AS VARCHAR) AS note FROM order_lines
