SELECT name, version, max(end_ts) AS max_end_ts FROM interval_ledger WHERE NOT is_dev AND NOT is_removed GROUP BY name, version
