-- The kept readings whose relative label differs between the cut points before and after a merge.
WITH merged AS MATERIALIZED $merged_archive,
old_cuts AS $station_quantiles,
new_cuts AS (WITH observations AS (FROM merged) FROM $station_quantiles),
kept AS (WITH observations AS (FROM merged WHERE source = 'archive') FROM $measure_values),
labels AS (
    SELECT
        stationid, measure,
        $levels[1 + (value > o.q20)::INT + (value > o.q40)::INT + (value > o.q60)::INT
            + (value > o.q80)::INT] AS old_label,
        $levels[1 + (value > n.q20)::INT + (value > n.q40)::INT + (value > n.q60)::INT
            + (value > n.q80)::INT] AS new_label
    FROM kept
    JOIN old_cuts AS o USING (stationid, measure)
    JOIN new_cuts AS n USING (stationid, measure)
)
SELECT *, count(*) AS readings FROM labels WHERE old_label <> new_label GROUP BY ALL
