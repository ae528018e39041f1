-- Frequency and means by station and compass sector.
SELECT
    stationid, wd_dir, count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY stationid) AS share,
    avg(ws) FILTER (isfinite(ws)) AS ws_mean,
    avg(so2) FILTER (isfinite(so2)) AS so2_mean,
    avg(no2) FILTER (isfinite(no2)) AS no2_mean,
    avg(pm25) FILTER (isfinite(pm25)) AS pm25_mean
FROM $featured_table
WHERE stationid IS NOT NULL AND isfinite(wd) AND wd >= 0
GROUP BY stationid, wd_dir
