-- The station dimension made from the raw station list.
SELECT
    stationid, stationname, prefecture AS prefecture_en, city AS city_en, street AS street_en,
    pincode, lat, lon
FROM $located_station_list LEFT JOIN $filled_geocache USING (lat, lon)
