-- The nearest place within 15 km of each distinct station position.
WITH positions AS (SELECT DISTINCT lat, lon FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT * FROM $nearest_to_positions
