SELECT n_rows FROM (SELECT count(*) AS n_rows FROM waiter_names WHERE id > 140) WHERE n_rows <= 20
