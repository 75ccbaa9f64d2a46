SELECT * FROM diners WHERE regexp_matches(email, '@localhost$') OR regexp_matches(email, '\s')
