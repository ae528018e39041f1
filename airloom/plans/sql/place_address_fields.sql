-- For each address field, the first non-empty value among its keys.
SELECT
    place_id,
    [address[k] FOR k IN ['state', 'province', 'region'] IF address[k] <> ''][1] AS prefecture,
    [address[k] FOR k IN ['city', 'town', 'village', 'municipality', 'county']
        IF address[k] <> ''][1] AS city,
    [address[k] FOR k IN ['road', 'neighbourhood', 'suburb'] IF address[k] <> ''][1] AS street,
    nullif(address['postcode'], '') AS pincode
FROM places
