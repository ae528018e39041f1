-- Latitude and longitude of every row of the raw station list.
SELECT stationid, geolocation, lat, lon FROM $located_station_list
