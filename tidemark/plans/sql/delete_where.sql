SELECT * FROM request_log WHERE NOT coalesce(status_code >= 500 AND latency_ms > 1000, false)
