WITH reads AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-02', TIMESTAMP '2025-01-01', INTERVAL 1 DAY)) AS read_at),
seen AS (SELECT read_at, max(extracted_at) AS extracted_at FROM reads JOIN marketing_feed ON extracted_at < read_at GROUP BY read_at),
customers AS (
  SELECT extracted_at, status FROM marketing_feed
  QUALIFY row_number() OVER (PARTITION BY extracted_at, customer_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST) = 1
),
counts AS (SELECT extracted_at, lower(trim(status)) AS status, count(*) AS n_customers FROM customers GROUP BY ALL),
built AS (SELECT extracted_at, min(read_at) AS built_at FROM seen GROUP BY extracted_at)
SELECT read_at, status, n_customers, built_at FROM seen JOIN counts USING (extracted_at) JOIN built USING (extracted_at)
