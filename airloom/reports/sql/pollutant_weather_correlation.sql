-- Pearson's correlation of each pollutant with each weather value per station.
SELECT
    stationid, pollutant, weather, count(*) AS n,
    CASE
        WHEN min(x) = max(x) OR min(y) = max(y) THEN NULL
        WHEN abs(corr(x, y)) <= 1e-9 THEN 0
        ELSE corr(x, y)
    END AS correlation
FROM observations
    UNPIVOT (x FOR pollutant IN (so2, no, no2, nox, co, ox, nmhc, ch4, thc, spm, pm25))
    UNPIVOT (y FOR weather IN (sp, ws, temp, hum))
WHERE stationid IS NOT NULL AND isfinite(x) AND isfinite(y)
GROUP BY stationid, pollutant, weather
HAVING count(*) >= 24
