-- One row per station-hour, from its different rows.
WITH different AS (SELECT *, count(*) AS copies FROM $keyed_readings GROUP BY ALL),
cleaned AS (
    SELECT
        stationid, hour_start,
        if(isfinite(COLUMNS(* EXCLUDE (stationid, obsdate, date, hour_start, copies))),
           COLUMNS(* EXCLUDE (stationid, obsdate, date, hour_start, copies)), NULL)
    FROM different
), means AS (
    SELECT stationid, hour_start, avg(COLUMNS(* EXCLUDE (stationid, hour_start)))
    FROM cleaned GROUP BY stationid, hour_start
), snapped AS (
    SELECT stationid, hour_start, COLUMNS(* EXCLUDE (stationid, hour_start))
        * (abs(COLUMNS(* EXCLUDE (stationid, hour_start))) > 1e-9)::INTEGER
    FROM means
), counts AS (
    SELECT
        stationid, hour_start, sum(copies)::BIGINT AS readings, count(*) AS distinct_readings,
        first(wd ORDER BY obsdate DESC, wd) FILTER (isfinite(wd) AND wd >= 0) AS latest_wd
    FROM different GROUP BY ALL
)
SELECT * EXCLUDE (latest_wd) REPLACE (latest_wd AS wd)
FROM counts JOIN snapped USING (stationid, hour_start)
