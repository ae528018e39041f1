-- The breaches of each plausibility rule per station.
WITH judged AS (
    SELECT
        stationid, obsdate,
        count(*) OVER (PARTITION BY stationid) AS readings,
        len([v FOR v IN [so2, no, no2, nox, co, ox, nmhc, ch4, thc, spm, pm25]
             IF isfinite(v) AND v < 0]) > 0 AS negative_pollutant,
        isfinite(wd) AND wd NOT BETWEEN 0 AND 360 AND wd <> -1 AS wind_direction,
        isfinite(hum) AND hum NOT BETWEEN 0 AND 100 AS humidity,
        isfinite(nox) AND isfinite(no) AND isfinite(no2)
            AND round(abs(nox - no - no2), 9) > 0.002 AS nox_balance,
        isfinite(thc) AND isfinite(nmhc) AND isfinite(ch4)
            AND round(abs(thc - nmhc - ch4), 9) > 0.02 AS thc_balance
    FROM observations
)
SELECT
    stationid, rule_name, count(*) AS breaches, readings,
    min(obsdate) AS first_obsdate, max(obsdate) AS last_obsdate
FROM (
    UNPIVOT judged ON COLUMNS(* EXCLUDE (stationid, obsdate, readings))
    INTO NAME rule_name VALUE broken
)
WHERE broken
GROUP BY ALL
