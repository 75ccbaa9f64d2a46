WITH f AS (SELECT event_date, loaded_at FROM dine_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at) = 1),
d AS (SELECT event_date, greatest(date_diff('day', event_date, CAST(loaded_at AS DATE)), 0) AS days FROM f WHERE event_date IS NOT NULL)
SELECT event_date, count(*) AS n_orders, count(*) FILTER (WHERE days > 0) AS n_late, max(days) AS lookback_needed,
       count(*) FILTER (WHERE days > 2) AS n_missed_by_two
FROM d GROUP BY event_date
