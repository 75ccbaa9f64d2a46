SELECT * FROM waiter_names WHERE name = ''
