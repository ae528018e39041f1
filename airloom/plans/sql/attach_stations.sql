-- Every reading with the details of its station, if the id names exactly one.
SELECT
    reading.*,
    nullif(stationname, '') AS stationname,
    nullif(prefecture_en, '') AS prefecture_en,
    nullif(city_en, '') AS city_en,
    nullif(street_en, '') AS street_en,
    nullif(pincode, '') AS pincode,
    lat,
    lon
FROM observations AS reading
LEFT JOIN $unique_stations AS station ON reading.stationid = nullif(station.stationid, '')
