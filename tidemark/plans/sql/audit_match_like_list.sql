SELECT * FROM diners WHERE NOT (phone LIKE '555-%') AND NOT (phone LIKE '(555)%') AND NOT (phone LIKE '+1555%')
