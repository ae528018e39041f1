-- The distance of every two located stations, in both orders, that could be within 25 km.
WITH located AS $located_stations
SELECT a.stationid AS station_a, b.stationid AS station_b, 2 * 6371008.8 * asin(least(1, sqrt(
    sin(radians(b.lat - a.lat) / 2) ^ 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
))) AS distance_m
FROM located AS a JOIN located AS b ON b.lat BETWEEN a.lat - 0.23 AND a.lat + 0.23
