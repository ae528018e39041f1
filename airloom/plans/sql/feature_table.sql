-- The 46 exported columns under their display names.
SELECT
    tid AS TID, sid AS SID, prefecture_en AS Prefecture, city_en AS City, street_en AS Street,
    pincode AS Pincode, hour AS Hour, year AS Year, month_name AS Month, weekday_name AS Day,
    time_of_day AS Time, dayType, workType, tHT,
    pm25 AS PM2_5, so2 AS SO2, no AS NO, no2 AS NO2, nox AS NOx, co AS CO, ox AS Ox, nmhc AS NMHC,
    ch4 AS CH4, thc AS THC, spm AS SPM, sp AS SP, wd AS WD, wd_dir AS WD_dir, ws AS WS,
    temp AS TEMP, hum AS HUM,
    pm25_label AS PM2_5_label, so2_label AS SO2_label, no_label AS NO_label,
    no2_label AS NO2_label, nox_label AS NOx_label, co_label AS CO_label, ox_label AS Ox_label,
    nmhc_label AS NMHC_label, ch4_label AS CH4_label, thc_label AS THC_label,
    spm_label AS SPM_label, sp_label AS SP_label, ws_label AS WS_label, temp_label AS TEMP_label,
    hum_label AS HUM_label
FROM $featured_table
