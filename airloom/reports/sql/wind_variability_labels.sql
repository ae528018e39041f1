-- The circular variance of each day. A day exceeds a cut if enough of its station's days lie below.
WITH days AS (
    SELECT
        stationid, date, count(*) AS readings,
        1 - sqrt(avg(sin(radians(wd))) ^ 2 + avg(cos(radians(wd))) ^ 2) AS raw,
        if(raw < 1e-9, 0, raw) AS wd_variance
    FROM $keyed_readings
    WHERE wd BETWEEN 0 AND 360
    GROUP BY stationid, date
    HAVING count(*) >= 2
), ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY stationid ORDER BY round(wd_variance, 9)) - 1 AS below,
        count(*) OVER (PARTITION BY stationid) AS n
    FROM days
)
SELECT
    stationid, date, readings, wd_variance,
    $levels[1 + len([k FOR k IN range(1, 5) IF 5 * below > k * (n - 1)])] AS wd_label
FROM ranked
