-- The median slope and Kendall's S over every two monthly means of a series.
WITH monthly AS (
    SELECT
        stationid, measure AS pollutant, year(obsdate) * 12 + month(obsdate) AS month_no,
        avg(value) AS mean, count(*) OVER (PARTITION BY stationid, measure) AS months
    FROM $measure_values
    WHERE stationid IS NOT NULL AND obsdate IS NOT NULL AND isfinite(value)
        AND measure IN ('no2', 'ox', 'pm25')
    GROUP BY stationid, measure, month_no
), changes AS (
    SELECT
        stationid, pollutant, months, b.month_no - a.month_no AS apart,
        if(abs(b.mean - a.mean) <= 1e-12, 0, b.mean - a.mean) AS change
    FROM monthly AS a JOIN monthly AS b USING (stationid, pollutant, months)
    WHERE apart > 0 AND months >= 6
)
SELECT
    stationid, pollutant, months,
    median(change * 12 / apart) AS slope_per_year, sum(sign(change))::BIGINT AS kendall_s
FROM changes GROUP BY ALL
