-- Every cached position resolved again, compared with its earlier answer.
WITH positions AS (SELECT lat, lon FROM geocache),
answers AS (
    SELECT
        lat, lon, b.prefecture, b.city, b.street, b.pincode,
        [a.prefecture, a.city, a.street, a.pincode] AS earlier,
        [b.prefecture, b.city, b.street, b.pincode] AS later
    FROM geocache AS a
    JOIN $nearest_to_positions USING (lat, lon)
    LEFT JOIN $place_address_fields AS b USING (place_id)
)
SELECT * EXCLUDE (earlier, later), CASE
    WHEN earlier IS NOT DISTINCT FROM later THEN 'same'
    WHEN list_count(earlier) = 0 THEN 'found'
    WHEN list_count(later) = 0 THEN 'lost'
    ELSE 'changed'
END AS outcome
FROM answers
