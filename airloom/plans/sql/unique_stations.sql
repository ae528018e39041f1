-- The stations whose id is on exactly one row.
SELECT * FROM stations
WHERE stationid IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY stationid) = 1
