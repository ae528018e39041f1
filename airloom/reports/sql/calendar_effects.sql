-- Means where each calendar flag holds and where it does not.
WITH flagged AS (
    SELECT
        stationid, measure AS pollutant, value,
        isodow(obsdate) >= 6 AS weekend,
        (obsdate::DATE IN (SELECT date FROM holidays)) IS TRUE AS holiday,
        hour(obsdate) IN (7, 8, 9, 17, 18, 19) AS peakHour
    FROM $measure_values
    WHERE stationid IS NOT NULL AND obsdate IS NOT NULL AND isfinite(value)
        AND measure IN ('no2', 'co', 'ox', 'pm25')
)
SELECT
    stationid, pollutant, flag,
    count(*) FILTER (holds) AS n_on, count(*) FILTER (NOT holds) AS n_off,
    avg(value) FILTER (holds) AS mean_on, avg(value) FILTER (NOT holds) AS mean_off,
    if(mean_off >= 1e-9, mean_on / mean_off, NULL) AS ratio
FROM (UNPIVOT flagged ON weekend, holiday, peakHour INTO NAME flag VALUE holds)
GROUP BY stationid, pollutant, flag
