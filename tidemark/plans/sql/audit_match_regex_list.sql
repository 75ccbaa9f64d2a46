SELECT * FROM request_log WHERE NOT regexp_matches(url, '^https://') AND NOT regexp_matches(url, '^http://legacy\.')
