WITH spine AS (SELECT CAST(d AS DATE) AS date_day FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
c AS (SELECT event_date, count(DISTINCT id) AS n FROM dine_orders WHERE event_date IS NOT NULL GROUP BY event_date)
SELECT date_day, CAST(coalesce(n, 0) AS BIGINT) AS n_orders FROM spine LEFT JOIN c ON c.event_date = spine.date_day
