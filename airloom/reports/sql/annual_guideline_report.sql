-- The values held against each guideline, summarised by station and year.
WITH usable AS (
    SELECT stationid, obsdate, measure AS pollutant, value FROM $measure_values
    WHERE stationid IS NOT NULL AND obsdate IS NOT NULL AND isfinite(value)
), assessed AS (
    FROM usable WHERE pollutant IN ('so2', 'ox', 'spm')
    UNION ALL
    SELECT stationid, obsdate::DATE, pollutant, avg(value)
    FROM usable WHERE pollutant IN ('pm25', 'no2') GROUP BY ALL
    UNION ALL
    SELECT DISTINCT ON (stationid, obsdate) stationid, obsdate, pollutant,
        avg(value) OVER (PARTITION BY stationid ORDER BY obsdate RANGE to_hours(8) PRECEDING)
    FROM usable WHERE pollutant = 'co'
), guidelines (pollutant, guideline) AS (
    VALUES ('so2', 0.10), ('ox', 0.06), ('spm', 0.20), ('pm25', 35), ('no2', 0.04), ('co', 20)
)
SELECT
    stationid, year(obsdate)::INTEGER AS year, pollutant,
    count(*) AS assessed,
    count(*) FILTER (round(value, 9) > guideline) AS exceedances,
    max(value) AS max_value,
    quantile_cont(value, 0.98) AS p98
FROM assessed JOIN guidelines USING (pollutant)
GROUP BY ALL
