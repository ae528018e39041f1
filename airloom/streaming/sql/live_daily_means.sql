-- Daily means of the finite values of the latest messages, and their labels.
WITH means AS (
    SELECT
        stationid, obsdate::DATE AS date, count(*) AS readings,
        avg(pm25) FILTER (isfinite(pm25)) AS pm25_daily_mean,
        avg(no2) FILTER (isfinite(no2)) AS no2_daily_mean
    FROM $latest_messages
    GROUP BY ALL
)
SELECT
    * EXCLUDE (p, n),
    $levels[1 + (p > 35)::INT + (p > 70)::INT + (p > 105)::INT + (p > 140)::INT] AS pm25_label,
    $levels[1 + (n > 0.04)::INT + (n > 0.06)::INT + (n > 0.12)::INT + (n > 0.18)::INT] AS no2_label
FROM (SELECT *, round(pm25_daily_mean, 9) AS p, round(no2_daily_mean, 9) AS n FROM means)
