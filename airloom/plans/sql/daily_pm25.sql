-- The mean of each station-day's finite PM2.5.
SELECT stationid, date, avg(pm25) AS pm25 FROM $keyed_readings WHERE isfinite(pm25) GROUP BY ALL
