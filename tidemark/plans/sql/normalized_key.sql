SELECT id, event_date, price,
  concat_ws(',', coalesce(CAST(id AS VARCHAR), ''), coalesce(strftime(event_date, '%Y-%m-%d'), ''),
            coalesce(CAST(CAST(price AS DECIMAL(38, 3)) AS VARCHAR), '')) AS normalized_key
FROM menu_prices
