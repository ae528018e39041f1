-- For each station-hour without a temperature, the nearest station that has one.
WITH hours AS (
    SELECT stationid, hour_start, avg(temp) FILTER (isfinite(temp)) AS mean
    FROM $keyed_readings SEMI JOIN $located_stations USING (stationid)
    GROUP BY ALL
), lacking AS (
    SELECT stationid, hour_start FROM hours WHERE mean IS NULL
), donors AS (
    SELECT
        lacking.*, station_b AS donor_stationid, distance_m, if(abs(mean) <= 1e-9, 0, mean) AS temp
    FROM lacking
    JOIN hours ON hours.hour_start = lacking.hour_start
    JOIN $station_distances ON station_a = lacking.stationid AND station_b = hours.stationid
    WHERE distance_m <= 20000 AND mean IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY lacking.stationid, lacking.hour_start ORDER BY round(distance_m, 3), station_b
    )
)
SELECT * FROM lacking LEFT JOIN donors USING (stationid, hour_start)
