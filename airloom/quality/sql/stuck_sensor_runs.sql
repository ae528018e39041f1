-- Six or more consecutive hours that are steady at one value.
WITH steady AS (
    SELECT stationid, measure, date_trunc('hour', obsdate) AS hour_start, min(value) AS reading
    FROM $measure_values
    WHERE stationid IS NOT NULL AND obsdate IS NOT NULL AND isfinite(value)
        AND measure IN ('no2', 'ox', 'pm25', 'temp')
    GROUP BY ALL
    HAVING min(value) = max(value)
), runs AS (
    SELECT *, hour_start - to_hours(
        row_number() OVER (PARTITION BY stationid, measure, reading ORDER BY hour_start)
    ) AS run
    FROM steady
)
SELECT
    stationid, measure, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
    count(*) AS hours, reading
FROM runs
GROUP BY stationid, measure, reading, run
HAVING count(*) >= 6
