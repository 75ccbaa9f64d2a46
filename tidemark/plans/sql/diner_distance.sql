SELECT id, 2 * 3961 * asin(sqrt(power(sin((radians(lat) - radians(40.6)) / 2), 2)
  + cos(radians(40.6)) * cos(radians(lat)) * power(sin((radians(lon) - radians(-73.95)) / 2), 2))) * 1.60934 AS distance_km
FROM diners
