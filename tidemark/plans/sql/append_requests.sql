SELECT * FROM request_log
