-- The records without an invalid cell, typed.
SELECT
    record_no,
    nullif(stationid, '') AS stationid,
    try_cast(trim(obsdate) AS TIMESTAMP) AS obsdate,
    try_cast(trim(COLUMNS(* EXCLUDE (record_no, stationid, obsdate))) AS DOUBLE)
FROM (
    SELECT
        record_no, stationid, obsdate,
        so2, no, no2, nox, co, ox, nmhc, ch4, thc, spm, pm25, sp, wd, ws, temp, hum
    FROM observation_csv ANTI JOIN $observation_cast_errors USING (record_no)
)
