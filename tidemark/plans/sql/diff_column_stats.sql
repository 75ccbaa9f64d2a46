WITH s AS (SELECT * FROM marketing_feed WHERE extracted_at = TIMESTAMP '2024-06-03 02:00:00'),
t AS (SELECT * FROM marketing_feed WHERE extracted_at = TIMESTAMP '2024-06-10 02:00:00'),
d AS (
  SELECT coalesce(s.customer_id, t.customer_id) AS customer_id,
         s.status AS s_status, t.status AS t_status, s.updated_at AS s_updated_at, t.updated_at AS t_updated_at,
         CASE WHEN s.customer_id IS NOT NULL AND t.customer_id IS NOT NULL THEN s.status IS NOT DISTINCT FROM t.status END AS status_match,
         CASE WHEN s.customer_id IS NOT NULL AND t.customer_id IS NOT NULL THEN s.updated_at IS NOT DISTINCT FROM t.updated_at END AS updated_at_match,
         CASE WHEN s.customer_id IS NOT NULL AND t.customer_id IS NOT NULL THEN 'both'
              WHEN s.customer_id IS NOT NULL THEN 'source_only' ELSE 'target_only' END AS row_class
  FROM s FULL OUTER JOIN t ON s.customer_id = t.customer_id
)
SELECT 'status' AS column_name, 100.0 * count(*) FILTER (WHERE status_match) / nullif(count(*), 0) AS pct_match FROM d WHERE row_class = 'both'
UNION ALL SELECT 'updated_at', 100.0 * count(*) FILTER (WHERE updated_at_match) / nullif(count(*), 0) FROM d WHERE row_class = 'both'
