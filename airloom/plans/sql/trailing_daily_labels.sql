-- PM2.5 and NO2 over the 24 hours up to each instant, the earlier end left out.
WITH means AS (
    SELECT DISTINCT ON (stationid, obsdate)
        stationid, obsdate,
        avg(pm25) FILTER (isfinite(pm25)) OVER last_day AS pm25_mean_24h,
        avg(no2) FILTER (isfinite(no2)) OVER last_day AS no2_mean_24h
    FROM $keyed_readings
    WINDOW last_day AS (
        PARTITION BY stationid ORDER BY epoch_us(obsdate) RANGE 86399999999 PRECEDING
    )
)
SELECT
    * EXCLUDE (p, n),
    $levels[1 + (p > 35)::INT + (p > 70)::INT + (p > 105)::INT + (p > 140)::INT] AS pm25_label,
    $levels[1 + (n > 0.04)::INT + (n > 0.06)::INT + (n > 0.12)::INT + (n > 0.18)::INT] AS no2_label
FROM (SELECT *, round(pm25_mean_24h, 9) AS p, round(no2_mean_24h, 9) AS n FROM means)
