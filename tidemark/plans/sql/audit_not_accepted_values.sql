SELECT * FROM request_log WHERE method IN ('TRACE', 'CONNECT', 'FETCH')
