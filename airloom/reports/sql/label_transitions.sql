-- The PM2.5 levels of successive days, counted by prefecture.
WITH days AS (
    SELECT
        stationid, date,
        $levels[greatest(1, least(5, ceil(round(pm25, 9) / 35)))::INTEGER] AS level
    FROM $daily_pm25
)
SELECT
    prefecture_en, today.level AS from_label, tomorrow.level AS to_label, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY prefecture_en, today.level) AS probability
FROM days AS today
JOIN days AS tomorrow ON tomorrow.stationid = today.stationid AND tomorrow.date = today.date + 1
LEFT JOIN $unique_stations AS station ON station.stationid = today.stationid
GROUP BY prefecture_en, today.level, tomorrow.level
