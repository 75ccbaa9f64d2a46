WITH o AS (
  SELECT floor(((start_ts % 86400 + 86400) % 86400) / 3600) AS sh,
         floor(((end_ts % 86400 + 86400) % 86400) / 3600) AS ch
  FROM dine_orders
), n AS (SELECT count(*) AS n FROM o),
p AS (SELECT sh AS v, count(*) / (SELECT n FROM n) AS p FROM o WHERE sh IS NOT NULL GROUP BY sh),
q AS (SELECT ch AS v, count(*) / (SELECT n FROM n) AS q FROM o WHERE ch IS NOT NULL GROUP BY ch)
SELECT kl_divergence FROM (SELECT sum(p * ln(p / q) + q * ln(q / p)) AS kl_divergence FROM p JOIN q USING (v))
WHERE kl_divergence > 0.01
