WITH o AS (SELECT o_orderkey, c_mktsegment, c_nationkey FROM orders LEFT JOIN customer ON o_custkey = c_custkey),
items AS (SELECT c_mktsegment, c_nationkey, sum(l_quantity) AS n FROM lineitem LEFT JOIN o ON l_orderkey = o_orderkey GROUP BY ALL),
placed AS (SELECT c_mktsegment, c_nationkey, count(*) AS n FROM o GROUP BY ALL)
SELECT coalesce(i.c_mktsegment, p.c_mktsegment) AS c_mktsegment, coalesce(i.c_nationkey, p.c_nationkey) AS c_nationkey,
  i.n AS total_ordered_items, p.n AS total_orders, i.n / p.n AS items_per_order
FROM items i FULL JOIN placed p ON i.c_mktsegment IS NOT DISTINCT FROM p.c_mktsegment AND i.c_nationkey IS NOT DISTINCT FROM p.c_nationkey
