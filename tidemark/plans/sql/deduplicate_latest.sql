SELECT customer_id, status, updated_at, extracted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC, updated_at DESC NULLS LAST, status ASC NULLS LAST) AS rn
  FROM marketing_feed
) WHERE rn = 1
