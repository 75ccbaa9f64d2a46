WITH r AS (SELECT method AS a, status_code AS b FROM request_log WHERE method IS NOT NULL AND status_code IS NOT NULL),
c AS (SELECT a, b, count(*) AS o FROM r GROUP BY a, b),
ra AS (SELECT a, sum(o) AS ra FROM c GROUP BY a),
cb AS (SELECT b, sum(o) AS cb FROM c GROUP BY b),
g AS (SELECT sum(o) AS g FROM c),
st AS (SELECT sum(power(o - ra * cb / g, 2) / (ra * cb / g)) AS chi FROM c JOIN ra USING (a) JOIN cb USING (b), g)
SELECT CAST(((SELECT count(*) FROM ra) - 1) * ((SELECT count(*) FROM cb) - 1) AS BIGINT) AS degrees_of_freedom, chi AS chi_square
FROM st WHERE chi <= 9.48773
