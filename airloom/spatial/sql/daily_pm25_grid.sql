-- Inverse-distance means at the grid nodes. Each station is held against whole rings of nodes.
WITH distances AS (
    SELECT stationid, lat_index, lon_index, 2 * 6371008.8 * asin(least(1, sqrt(
        sin(radians(lat_index / 10 - lat) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(lat_index / 10))
            * sin(radians(lon_index / 10 - lon) / 2) ^ 2
    ))) AS distance_m
    FROM $located_stations
    JOIN range(-900, 901) AS ring(lat_index) ON abs(lat_index / 10 - lat) <= 0.14,
    unnest(range(-1800, 1800)) AS node(lon_index)
)
SELECT
    date, lat_index::INTEGER AS lat_index, lon_index::INTEGER AS lon_index,
    count(*) AS station_count,
    weighted_avg(pm25, 1 / greatest(distance_m, 100) ^ 2) AS pm25
FROM $daily_pm25 JOIN distances USING (stationid)
WHERE distance_m <= 15000
GROUP BY 1, 2, 3
