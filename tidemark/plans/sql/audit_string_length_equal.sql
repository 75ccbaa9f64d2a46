SELECT * FROM diners WHERE length(zip) <> 5
