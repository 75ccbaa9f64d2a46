-- Missing days (no lookback) as in backfill_batches, less those that the model or one upstream is not ready for.
WITH RECURSIVE recs AS (
  SELECT name, version, start_ts, end_ts, created_ts, is_removed FROM interval_ledger WHERE NOT is_dev AND end_ts > start_ts
),
versions AS (SELECT DISTINCT name, version, TRY_CAST(regexp_extract(name, '([0-9]+)$', 1) AS BIGINT) AS n FROM interval_ledger WHERE NOT is_dev),
grid AS (SELECT name, version, n, 1704067200000 + i * 86400000 AS s FROM versions, range(0, 366) t(i)),
bounds AS (SELECT DISTINCT name, version, start_ts AS p FROM recs UNION SELECT DISTINCT name, version, end_ts FROM recs),
segs AS (SELECT name, version, p AS s, lead(p) OVER (PARTITION BY name, version ORDER BY p) AS e FROM bounds),
uncovered AS (
  SELECT g.name, g.version, g.s, g.e FROM segs g JOIN recs r ON r.name = g.name AND r.version = g.version AND r.start_ts <= g.s AND g.s < r.end_ts
  WHERE g.e IS NOT NULL GROUP BY ALL HAVING arg_max(r.is_removed, r.created_ts * 2 + CAST(r.is_removed AS INTEGER))
  UNION ALL
  SELECT g.name, g.version, g.s, g.e FROM segs g WHERE g.e IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM recs r WHERE r.name = g.name AND r.version = g.version AND r.start_ts <= g.s AND g.s < r.end_ts)
),
span AS (SELECT name, version, min(p) AS lo, max(p) AS hi FROM bounds GROUP BY ALL),
missing AS (
  SELECT g.* FROM grid g LEFT JOIN span USING (name, version)
  WHERE lo IS NULL OR s < lo OR s + 86400000 > hi
    OR EXISTS (SELECT 1 FROM uncovered u WHERE u.name = g.name AND u.version = g.version AND u.s < g.s + 86400000 AND g.s < u.e)
),
blocked AS (
  SELECT DISTINCT n, s FROM missing WHERE n % 3 = 2 AND s > 1735689600000 - 7 * 86400000
  UNION
  SELECT v.n, b.s FROM blocked b JOIN versions v ON v.n >= 2 AND v.n // 2 = b.n
),
ready AS (SELECT * FROM missing m WHERE NOT EXISTS (SELECT 1 FROM blocked b WHERE b.n = m.n AND b.s = m.s)),
runs AS (SELECT *, s // 86400000 - row_number() OVER (PARTITION BY name, version ORDER BY s) AS run FROM ready),
cut AS (SELECT *, (row_number() OVER (PARTITION BY name, version, run ORDER BY s) - 1) // 10 AS batch FROM runs)
SELECT name, version, min(s) AS batch_start, max(s) + 86400000 AS batch_end, CAST(count(*) AS INTEGER) AS n_units
FROM cut GROUP BY name, version, run, batch
