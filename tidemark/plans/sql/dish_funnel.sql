WITH t AS (SELECT DISTINCT ON (tap_id) tap_id, device_id, tapped_at, lower(trim(screen)) AS screen, item_id FROM app_taps),
g AS (
  SELECT *, CASE WHEN tapped_at <= lag(tapped_at) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens,
    row_number() OVER w AS place FROM t WINDOW w AS (PARTITION BY device_id ORDER BY tapped_at, tap_id)
),
n AS (SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY place) AS session FROM g),
s AS (SELECT *, min(tapped_at) OVER (PARTITION BY device_id, session) AS session_start FROM n),
viewed AS (
  SELECT device_id, session, session_start, item_id, min(place) AS first_view FROM s
  WHERE screen = 'dish' AND item_id IS NOT NULL GROUP BY ALL
),
flags AS (
  SELECT v.session_start, v.item_id,
    (SELECT min(c.place) FROM s c WHERE c.device_id = v.device_id AND c.session = v.session AND c.item_id = v.item_id
      AND c.screen = 'cart' AND c.place > v.first_view) AS carted,
    (SELECT max(p.place) FROM s p WHERE p.device_id = v.device_id AND p.session = v.session AND p.screen = 'paid') AS paid
  FROM viewed v
)
SELECT CAST(date_trunc('month', session_start) AS DATE) AS month_start, item_id, count(*) AS n_viewed, count(carted) AS n_carted,
  count(*) FILTER (WHERE paid > carted) AS n_paid, count(carted) / count(*) AS cart_rate,
  count(*) FILTER (WHERE paid > carted) / count(*) AS paid_rate
FROM flags GROUP BY ALL
