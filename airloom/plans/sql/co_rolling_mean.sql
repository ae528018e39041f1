-- Every reading's trailing CO mean and its label.
SELECT stationid, obsdate, co, co_roll8h, co_label FROM $featured_table
