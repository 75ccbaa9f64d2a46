WITH t AS (SELECT * FROM marketing_feed WHERE extracted_at = TIMESTAMP '2024-06-10 02:00:00'),
sk AS (SELECT id AS k, count(*) AS n FROM diners GROUP BY id),
tk AS (SELECT customer_id AS k, count(*) AS n FROM t GROUP BY customer_id)
SELECT 'source' AS side, CAST(sum(n) AS BIGINT) AS n_rows, count(k) AS n_distinct_keys,
       CAST(coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) AS BIGINT) AS n_null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS n_repeated_keys FROM sk
UNION ALL
SELECT 'target', CAST(sum(n) AS BIGINT), count(k), CAST(coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) AS BIGINT),
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) FROM tk
