WITH b AS (
  SELECT customer_id, status, updated_at, extracted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, extracted_at ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM marketing_feed
  ) WHERE rn = 1
),
idx AS (
  SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS i, lead(extracted_at) OVER (ORDER BY extracted_at) AS next_e
  FROM (SELECT DISTINCT extracted_at FROM marketing_feed)
),
bb AS (SELECT b.*, idx.i, idx.next_e FROM b JOIN idx USING (extracted_at)),
tx AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY i) AS k,
         first_value(updated_at) OVER (PARTITION BY customer_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_u,
         max(updated_at) OVER (PARTITION BY customer_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM bb
),
tv AS (SELECT * FROM tx WHERE k = 1 OR (first_u IS NOT NULL AND updated_at > prev_max)),
history AS (
  SELECT customer_id, status, updated_at,
         CASE WHEN k = 1 THEN TIMESTAMP '1970-01-01 00:00:00' ELSE updated_at END AS valid_from,
         lead(updated_at) OVER (PARTITION BY customer_id ORDER BY i) AS valid_to
  FROM tv
),
s1 AS (SELECT *, CASE WHEN i - lag(i) OVER (PARTITION BY customer_id ORDER BY i) = 1 THEN 0 ELSE 1 END AS brk FROM bb),
s2 AS (SELECT *, sum(brk) OVER (PARTITION BY customer_id ORDER BY i ROWS UNBOUNDED PRECEDING) - 1 AS seg FROM s1),
hx AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, seg ORDER BY i) AS k,
         first_value(updated_at) OVER (PARTITION BY customer_id, seg ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_u,
         max(updated_at) OVER (PARTITION BY customer_id, seg ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
         last_value(next_e) OVER (PARTITION BY customer_id, seg ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS seg_end
  FROM s2
),
hv AS (SELECT * FROM hx WHERE k = 1 OR (first_u IS NOT NULL AND updated_at > prev_max)),
ht AS (SELECT *, coalesce(lead(updated_at) OVER (PARTITION BY customer_id, seg ORDER BY i), seg_end) AS valid_to FROM hv),
hl AS (SELECT *, max(valid_to) OVER (PARTITION BY customer_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_to FROM ht),
hard_history AS (
  SELECT customer_id, status, updated_at,
         CASE WHEN k = 1 AND seg = 0 THEN TIMESTAMP '1970-01-01 00:00:00'
              WHEN k = 1 AND updated_at IS NULL THEN last_to
              WHEN k = 1 THEN greatest(last_to, updated_at)
              ELSE updated_at END AS valid_from,
         valid_to
  FROM hl
),
cx AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY i) AS k, lag(status) OVER (PARTITION BY customer_id ORDER BY i) AS prev_status FROM bb),
cv AS (
  SELECT *, CASE WHEN k = 1 AND i = 1 THEN TIMESTAMP '1970-01-01 00:00:00' ELSE extracted_at END AS vf
  FROM cx WHERE k = 1 OR prev_status IS DISTINCT FROM status
),
col_history AS (
  SELECT customer_id, status, updated_at, vf AS valid_from, lead(vf) OVER (PARTITION BY customer_id ORDER BY i) AS valid_to FROM cv
),
current_customers AS (
  SELECT o.customer_id, h.status, z.zip
  FROM (SELECT DISTINCT customer_id FROM dine_orders WHERE customer_id > 0) o
  LEFT JOIN history h ON h.customer_id = o.customer_id AND h.valid_to IS NULL
  LEFT JOIN (SELECT id, zip FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY register_ds DESC, zip DESC NULLS LAST) AS rn FROM diners) WHERE rn = 1) z
    ON z.id = o.customer_id
)
SELECT customer_id, zip FROM current_customers WHERE status = 'active'
