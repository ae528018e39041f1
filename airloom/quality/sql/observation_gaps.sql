-- The hours between each two successive reported hours of a station.
SELECT
    stationid,
    hour_start + INTERVAL 1 HOUR AS first_missing,
    next_hour - INTERVAL 1 HOUR AS last_missing,
    date_diff('hour', hour_start, next_hour) - 1 AS missing_hours
FROM (
    SELECT *, lead(hour_start) OVER (PARTITION BY stationid ORDER BY hour_start) AS next_hour
    FROM $keyed_readings
)
WHERE missing_hours > 0
