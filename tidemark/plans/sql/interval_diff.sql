SELECT a.id, a.name, a.start_ts, a.end_ts FROM interval_ledger a
WHERE NOT a.is_dev AND NOT a.is_removed AND NOT EXISTS (
  SELECT 1 FROM interval_ledger b WHERE b.is_dev AND b.name = a.name AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
)
