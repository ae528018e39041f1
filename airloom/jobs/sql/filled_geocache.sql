-- The cache with an answer for every position of the raw station list.
WITH positions AS (
    SELECT DISTINCT lat, lon FROM $located_station_list ANTI JOIN geocache USING (lat, lon)
    WHERE lat IS NOT NULL
)
SELECT * FROM geocache
UNION ALL
SELECT lat, lon, prefecture, city, street, pincode
FROM $nearest_to_positions LEFT JOIN $place_address_fields USING (place_id)
