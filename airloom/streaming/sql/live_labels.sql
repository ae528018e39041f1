-- Each message labelled with the archive's cut points. Its id rides along as an extra column.
WITH cut_points AS MATERIALIZED (
    SELECT stationid, measure, round(COLUMNS('^q'), 9) FROM $station_quantiles
)
SELECT
    message_id, stationid, obsdate, prefecture_en, city_en, tid, dayType, workType, tHT, wd_dir,
    so2_label, ox_label, spm_label, no_label, nox_label, nmhc_label, ch4_label, thc_label,
    sp_label, ws_label, temp_label, hum_label
FROM (WITH observations AS (SELECT DISTINCT * FROM observation_feed) FROM $labelled_features)
