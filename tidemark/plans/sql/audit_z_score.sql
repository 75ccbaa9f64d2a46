WITH s AS (SELECT avg(latency_ms) AS m, stddev_samp(latency_ms) AS sd FROM request_log)
SELECT latency_ms, (latency_ms - m) / sd AS z_score FROM request_log, s
WHERE sd <> 0 AND abs((latency_ms - m) / sd) > 3
