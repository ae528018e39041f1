-- The nearest place in reach of each row of a table positions, by comparing all pairs.
WITH distances AS (
    SELECT a.lat, a.lon, place_id, 2 * 6371008.8 * asin(least(1, sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    ))) AS distance_m
    FROM (FROM positions WHERE abs(lat) <= 90 AND abs(lon) <= 180) AS a
    JOIN (FROM places WHERE abs(lat) <= 90 AND abs(lon) <= 180) AS b
        ON b.lat BETWEEN a.lat - 0.14 AND a.lat + 0.14
), best AS (
    FROM distances
    WHERE distance_m <= 15000
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY round(distance_m, 3), place_id) = 1
)
SELECT lat, lon, place_id, distance_m FROM positions LEFT JOIN best USING (lat, lon)
