WITH recs AS (
  SELECT name, version, start_ts, end_ts, created_ts, is_removed FROM interval_ledger WHERE NOT is_dev AND end_ts > start_ts
),
bounds AS (SELECT DISTINCT name, version, start_ts AS p FROM recs UNION SELECT DISTINCT name, version, end_ts FROM recs),
segs AS (SELECT name, version, p AS s, lead(p) OVER (PARTITION BY name, version ORDER BY p) AS e FROM bounds),
verdict AS (
  SELECT g.name, g.version, g.s, g.e, arg_max(r.is_removed, r.created_ts * 2 + CAST(r.is_removed AS INTEGER)) AS removed
  FROM segs g JOIN recs r ON r.name = g.name AND r.version = g.version AND r.start_ts <= g.s AND g.s < r.end_ts
  WHERE g.e IS NOT NULL
  GROUP BY g.name, g.version, g.s, g.e
),
cov AS (SELECT name, version, s, e FROM verdict WHERE NOT removed),
m AS (SELECT *, max(e) OVER (PARTITION BY name, version ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM cov),
g AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END) OVER (PARTITION BY name, version ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS grp FROM m),
merged AS (SELECT name, version, min(s) AS start_ts, max(e) AS end_ts FROM g GROUP BY name, version, grp),
versions AS (SELECT DISTINCT name, version FROM interval_ledger WHERE NOT is_dev),
grid AS (
  SELECT v.name, v.version, i, 1704067200000 + i * 86400000 AS bucket_start, 1704067200000 + (i + 1) * 86400000 AS bucket_end
  FROM versions v, range(0, 366) t(i)
),
flags AS (
  SELECT g.*, NOT EXISTS (
    SELECT 1 FROM merged c WHERE c.name = g.name AND c.version = g.version AND c.start_ts <= g.bucket_start AND g.bucket_end <= c.end_ts
  ) AS miss
  FROM grid g
), runs AS (
  SELECT *, i - row_number() OVER (PARTITION BY name, version ORDER BY i) AS run FROM flags WHERE miss
),
cut AS (SELECT *, (row_number() OVER (PARTITION BY name, version, run ORDER BY i) - 1) // 10 AS b FROM runs)
SELECT name, version, min(bucket_start) AS batch_start, max(bucket_end) AS batch_end, CAST(count(*) AS INTEGER) AS n_units
FROM cut GROUP BY name, version, run, b
