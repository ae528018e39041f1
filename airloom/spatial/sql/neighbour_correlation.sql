-- The agreement of hourly PM2.5 means between stations within 10 km.
WITH hours AS (
    SELECT stationid, hour_start, avg(pm25) AS mean FROM $keyed_readings
    WHERE isfinite(pm25) GROUP BY ALL
)
SELECT
    station_a, station_b, distance_m, count(*) AS shared_hours,
    if(avg(abs(a.mean - b.mean)) <= 1e-9, 0, avg(abs(a.mean - b.mean))) AS mean_abs_diff,
    CASE
        WHEN least(max(a.mean) - min(a.mean), max(b.mean) - min(b.mean)) < 1e-9 THEN NULL
        WHEN abs(corr(a.mean, b.mean)) <= 1e-9 THEN 0
        ELSE corr(a.mean, b.mean)
    END AS correlation
FROM $station_distances
JOIN hours AS a ON a.stationid = station_a
JOIN hours AS b ON b.stationid = station_b AND b.hour_start = a.hour_start
WHERE station_a < station_b AND distance_m <= 10000
GROUP BY station_a, station_b, distance_m
HAVING count(*) >= 24
