WITH o AS (
  SELECT id, max_by(struct_pack(c := customer_id, d := event_date, s := start_ts), loaded_at) AS x FROM dine_orders GROUP BY id
),
placed AS (SELECT id AS order_id, x.c AS customer_id, x.d AS event_date, make_timestamp(x.s * 1000000) AS seat_time FROM o WHERE x.d IS NOT NULL),
r AS (SELECT DISTINCT ON (request_id) customer_id, ts FROM request_log WHERE customer_id IS NOT NULL),
u AS (
  SELECT order_id, count(*) AS n, max(ts) AS latest FROM placed JOIN r ON r.customer_id = placed.customer_id
    AND r.ts BETWEEN seat_time - INTERVAL 30 DAY AND seat_time GROUP BY order_id
)
SELECT order_id, customer_id, event_date, seat_time, n AS usage_count, latest AS last_usage,
  CAST(date_diff('day', CAST(latest AS DATE), CAST(seat_time AS DATE)) AS INTEGER) AS days_since_last_usage,
  CASE WHEN n IS NULL THEN 'New User' WHEN n > 100 THEN 'Power User' WHEN n > 50 THEN 'Regular User' ELSE 'Light User' END AS user_type
FROM placed LEFT JOIN u USING (order_id)
