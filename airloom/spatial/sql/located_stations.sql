-- The unique stations whose position is on the globe.
SELECT stationid, lat, lon FROM $unique_stations WHERE abs(lat) <= 90 AND abs(lon) <= 180
