SELECT DISTINCT id AS customer_id, md5(name) AS name, md5(email) AS email, md5(phone) AS phone, register_ds
FROM diners
WHERE regexp_matches(register_ds, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(register_ds, '%Y-%m-%d') IS NOT NULL
  AND register_ds BETWEEN '2024-01-01' AND '2024-12-31'
