SELECT * FROM menu_prices
