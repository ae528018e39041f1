-- The labels that follow from a single reading.
SELECT stationid, obsdate, so2, ox, spm, wd, so2_label, ox_label, spm_label, wd_dir
FROM $featured_table
