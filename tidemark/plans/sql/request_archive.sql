SELECT DISTINCT ON (request_id) *, regexp_extract(url, '^(.*?://[^/?#]*)', 1, 's') AS origin, CAST(date_trunc('month', ts) AS TIMESTAMP) AS month FROM request_log
