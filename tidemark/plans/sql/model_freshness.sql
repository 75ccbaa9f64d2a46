SELECT name, version, max(end_ts) AS max_end_ts,
       (SELECT max(epoch_ms(loaded_at)) FROM dine_orders) - max(end_ts) AS lag_ms
FROM interval_ledger WHERE NOT is_dev AND NOT is_removed GROUP BY name, version
