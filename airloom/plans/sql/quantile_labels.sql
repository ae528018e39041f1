-- The nine labels that are relative to the station's history.
SELECT
    stationid, obsdate, no, nox, nmhc, ch4, thc, sp, ws, temp, hum,
    no_label, nox_label, nmhc_label, ch4_label, thc_label, sp_label, ws_label, temp_label, hum_label
FROM $featured_table
