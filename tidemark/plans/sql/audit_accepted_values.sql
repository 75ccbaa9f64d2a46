SELECT * FROM marketing_feed WHERE status NOT IN ('active', 'inactive', 'paused')
