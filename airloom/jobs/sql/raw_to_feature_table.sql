-- The feature table of the converted readings, enriched stations and generated holidays.
WITH observations AS MATERIALIZED $converted_observations,
stations AS MATERIALIZED $enriched_stations,
holidays AS MATERIALIZED $holiday_calendar
SELECT * FROM $feature_table
