SELECT * FROM waiter_names
