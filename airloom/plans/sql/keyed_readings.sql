-- The readings that have a station and a time.
SELECT *, obsdate::DATE AS date, date_trunc('hour', obsdate) AS hour_start
FROM observations
WHERE stationid IS NOT NULL AND obsdate IS NOT NULL
