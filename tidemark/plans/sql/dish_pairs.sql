WITH l AS (SELECT DISTINCT ON (id) order_id, item_id, quantity FROM order_lines),
b AS (SELECT DISTINCT order_id, item_id FROM l WHERE quantity > 0),
n AS (SELECT item_id, count(*) AS n FROM b GROUP BY item_id),
pairs AS (
  SELECT a.item_id AS item_a, c.item_id AS item_b, count(*) AS n_together
  FROM b a JOIN b c ON a.order_id = c.order_id AND a.item_id < c.item_id GROUP BY ALL
)
SELECT item_a, item_b, n_together, n_together / na.n AS confidence_ab, n_together / nb.n AS confidence_ba,
  n_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (na.n::DOUBLE * nb.n) AS lift
FROM pairs JOIN n na ON na.item_id = item_a JOIN n nb ON nb.item_id = item_b
