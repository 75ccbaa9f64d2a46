SELECT name, version, start_ts AS lower_bound, end_ts AS upper_bound, next_lower_bound FROM (
  SELECT *, lead(start_ts) OVER (PARTITION BY name, version ORDER BY start_ts, end_ts) AS next_lower_bound
  FROM interval_ledger WHERE NOT is_dev AND NOT is_removed
) WHERE start_ts > end_ts OR start_ts IS NULL OR end_ts IS NULL OR end_ts > next_lower_bound
