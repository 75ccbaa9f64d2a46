WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log),
m AS (SELECT *, max(ts) OVER (ORDER BY received_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen,
             date_trunc('hour', ts) AS ws FROM r),
k AS (SELECT * FROM m WHERE seen IS NULL OR seen <= ws + INTERVAL 2 HOUR)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, count(*) AS n_requests,
       count(*) FILTER (WHERE status_code >= 500) AS n_errors
FROM k GROUP BY ws
