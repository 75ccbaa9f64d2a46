SELECT 1 AS violation FROM diners WHERE id = 1 HAVING count(*) > 0 AND count(email) = 0
