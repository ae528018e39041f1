-- What the cache already answers for every row of the raw station list.
SELECT
    stationid, listed.lat, listed.lon, prefecture, city, street, pincode,
    geocache.lat IS NOT NULL AS cached
FROM $located_station_list AS listed
LEFT JOIN geocache ON listed.lat = geocache.lat AND listed.lon = geocache.lon
