-- All 59 columns, with the cut points of the readings themselves.
WITH cut_points AS $station_quantiles
SELECT * FROM $labelled_features
