SELECT * FROM (
  SELECT count(*) AS cnt_tot, count(email) AS cnt_not_null, count(*) - count(email) AS cnt_null FROM diners
) WHERE cnt_not_null <= cnt_tot * 0.99
