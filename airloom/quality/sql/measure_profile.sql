-- Counts and moments of every measure by year.
SELECT
    year(obsdate)::INTEGER AS year, measure,
    count(*) AS readings,
    count(*) - count(value) AS null_values,
    count(value) - count(usable) AS non_finite,
    count(*) FILTER (usable < 0) AS negatives,
    min(usable) AS min_value, max(usable) AS max_value,
    avg(usable) AS mean_value, stddev_samp(usable) AS stddev_value
FROM (SELECT *, if(isfinite(value), value, NULL) AS usable FROM $measure_values)
GROUP BY ALL
