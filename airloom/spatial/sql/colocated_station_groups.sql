-- Everything that each station reaches through links of at most a kilometre.
WITH RECURSIVE links AS MATERIALIZED (FROM $station_distances WHERE distance_m <= 1000),
reach AS (
    SELECT station_a AS stationid, station_b AS other FROM links
    UNION
    SELECT stationid, station_b FROM reach JOIN links ON station_a = other
)
SELECT stationid, min(other) AS site_id, count(*) AS site_size FROM reach GROUP BY stationid
