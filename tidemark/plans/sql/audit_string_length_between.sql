SELECT * FROM waiter_names WHERE length(name) < 3 OR length(name) > 12
