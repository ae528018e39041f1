-- The base features with ids, names and labels, given a table cut_points of station quantiles.
WITH base AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM $base_features
), rated AS (
    SELECT
        row_no, stationid, no, nox, nmhc, ch4, thc, sp, ws, temp, hum,
        so2 / 0.10 AS so2, ox / 0.06 AS ox, spm / 0.20 AS spm, round(co_roll8h, 9) / 20 AS co,
        round(pm25_daily_mean, 9) / 35 AS pm25, round(no2_daily_mean, 9) AS no2
    FROM base
), labels AS (
    SELECT row_no, map(list(measure), list($levels[1 + exceeded])) AS level
    FROM (
        SELECT
            row_no, measure,
            CASE
                WHEN measure = 'no2' THEN [0.04, 0.06, 0.12, 0.18]::DOUBLE[]
                WHEN measure IN ('so2', 'ox', 'spm', 'co', 'pm25') THEN [1, 2, 3, 4]
                ELSE [q20, q40, q60, q80]
            END AS bounds,
            list_sum([(value > bound)::INTEGER FOR bound IN bounds])::INTEGER AS exceeded
        FROM (UNPIVOT rated ON COLUMNS(* EXCLUDE (row_no, stationid)) INTO NAME measure VALUE value)
        LEFT JOIN cut_points USING (stationid, measure)
    )
    GROUP BY row_no
)
SELECT
    base.* EXCLUDE (row_no),
    strftime(obsdate, 'T%Y%m%d%H') AS tid,
    'S' || stationid AS sid,
    if(is_weekend, 'weekend', 'weekDay') AS dayType,
    if(is_holiday, 'holiday', 'workday') AS workType,
    if(is_peak_hour, 'peakHour', 'nonPeakHour') AS tHT,
    if(wd >= 0, ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][
        1 + len([edge FOR edge IN range(8) IF wd >= 22.5 + 45 * edge])
    ], NULL) AS wd_dir,
    level['pm25'] AS pm25_label, level['so2'] AS so2_label, level['no'] AS no_label,
    level['no2'] AS no2_label, level['nox'] AS nox_label, level['co'] AS co_label,
    level['ox'] AS ox_label, level['nmhc'] AS nmhc_label, level['ch4'] AS ch4_label,
    level['thc'] AS thc_label, level['spm'] AS spm_label, level['sp'] AS sp_label,
    level['ws'] AS ws_label, level['temp'] AS temp_label, level['hum'] AS hum_label
FROM base LEFT JOIN labels USING (row_no)
