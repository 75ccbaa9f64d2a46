SELECT * FROM (SELECT avg(latency_ms) AS mean_latency_ms FROM request_log) WHERE mean_latency_ms < 10 OR mean_latency_ms > 40
