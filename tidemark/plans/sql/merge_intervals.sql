WITH r AS (SELECT DISTINCT name, version, start_ts, end_ts FROM interval_ledger WHERE NOT is_dev AND NOT is_removed),
m AS (SELECT *, max(end_ts) OVER (PARTITION BY name, version ORDER BY start_ts, end_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM r),
g AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR start_ts > prev_end THEN 1 ELSE 0 END) OVER (PARTITION BY name, version ORDER BY start_ts, end_ts ROWS UNBOUNDED PRECEDING) AS grp FROM m)
SELECT name, version, min(start_ts) AS start_ts, max(end_ts) AS end_ts FROM g GROUP BY name, version, grp
