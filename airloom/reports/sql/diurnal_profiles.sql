-- Means by station, type of day and hour.
SELECT
    stationid,
    if(isodow(obsdate) >= 6, 'weekend', 'weekDay') AS dayType,
    hour(obsdate)::INTEGER AS hour,
    count(*) AS readings,
    avg(no2) FILTER (isfinite(no2)) AS no2_mean,
    avg(ox) FILTER (isfinite(ox)) AS ox_mean,
    avg(pm25) FILTER (isfinite(pm25)) AS pm25_mean
FROM $keyed_readings
GROUP BY ALL
