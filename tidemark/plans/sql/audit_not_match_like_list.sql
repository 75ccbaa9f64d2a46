SELECT * FROM request_log WHERE url LIKE '%?q=%' OR url LIKE '%/static/%'
