SELECT event_date,
  CAST(sum(CASE WHEN item_id = 1 THEN 1 ELSE 0 END) AS BIGINT) AS item_1,
  CAST(sum(CASE WHEN item_id = 2 THEN 1 ELSE 0 END) AS BIGINT) AS item_2,
  CAST(sum(CASE WHEN item_id = 3 THEN 1 ELSE 0 END) AS BIGINT) AS item_3,
  CAST(sum(CASE WHEN item_id = 4 THEN 1 ELSE 0 END) AS BIGINT) AS item_4,
  CAST(sum(CASE WHEN item_id = 5 THEN 1 ELSE 0 END) AS BIGINT) AS item_5
FROM order_lines GROUP BY event_date
