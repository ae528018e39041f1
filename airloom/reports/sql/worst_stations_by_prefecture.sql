-- The first three stations of each prefecture and year by days above the PM2.5 guideline.
WITH years AS (
    SELECT
        prefecture_en, year(date)::INTEGER AS year, stationid, stationname,
        count(*) AS days_measured, count(*) FILTER (round(pm25, 9) > 35) AS days_over,
        avg(pm25) AS pm25_mean
    FROM $daily_pm25 JOIN $unique_stations USING (stationid)
    WHERE prefecture_en IS NOT NULL
    GROUP BY ALL
)
SELECT
    prefecture_en, year,
    row_number() OVER (
        PARTITION BY prefecture_en, year
        ORDER BY days_over DESC, round(pm25_mean, 9) DESC, stationid
    )::INTEGER AS rank_no,
    * EXCLUDE (prefecture_en, year)
FROM years
QUALIFY rank_no <= 3
