-- The values more than ten median absolute deviations from their station's median.
WITH centred AS (
    SELECT stationid, obsdate, measure, value AS reading, median(value) OVER series AS median_value
    FROM $measure_values
    WHERE stationid IS NOT NULL AND measure <> 'wd' AND isfinite(value)
    WINDOW series AS (PARTITION BY stationid, measure)
    QUALIFY count(*) OVER series >= 24
), spread AS (
    SELECT *, median(abs(reading - median_value)) OVER (PARTITION BY stationid, measure) AS mad
    FROM centred
)
SELECT *, abs(reading - median_value) / mad AS score
FROM spread
WHERE mad >= 1e-9 AND round(score, 6) > 10
