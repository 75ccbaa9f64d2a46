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
, c AS (
  SELECT (SELECT count(*) FROM s) AS source_count, (SELECT count(*) FROM t) AS target_count,
         count(*) FILTER (WHERE row_class = 'both') AS join_count,
         count(*) FILTER (WHERE row_class = 'both' AND status_match AND updated_at_match) AS full_match_count,
         count(*) FILTER (WHERE row_class = 'source_only') AS s_only_count,
         count(*) FILTER (WHERE row_class = 'target_only') AS t_only_count
  FROM d
)
SELECT source_count, target_count, join_count, full_match_count, join_count - full_match_count AS partial_match_count,
       s_only_count, t_only_count,
       2.0 * full_match_count / (source_count + target_count) * 100 AS match_pct,
       1.0 * s_only_count / (source_count + target_count) * 100 AS s_only_pct,
       1.0 * t_only_count / (source_count + target_count) * 100 AS t_only_pct
FROM c
