SELECT CAST(rank_id AS INTEGER) AS rank_id FROM (SELECT row_number() OVER (PARTITION BY id) AS rank_id FROM dine_orders) WHERE rank_id > 1
