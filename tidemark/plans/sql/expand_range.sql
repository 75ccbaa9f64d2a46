SELECT id, s AS bucket_start, least(s + 3600000, end_ts) AS bucket_end
FROM interval_ledger, LATERAL (SELECT unnest(range(start_ts, end_ts, 3600000)) AS s)
WHERE NOT is_removed AND end_ts > start_ts
