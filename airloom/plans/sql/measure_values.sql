-- One row per reading and measure, nulls included.
SELECT stationid, obsdate, measure, value
FROM observations UNPIVOT INCLUDE NULLS (
    value FOR measure IN (
        so2, no, no2, nox, co, ox, nmhc, ch4, thc, spm, pm25, sp, wd, ws, temp, hum
    )
)
