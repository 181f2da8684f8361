-- Each distinct place, once per matching state code.
SELECT state_code, city, zip, latitude, longitude, coalesce(nullif(state_name, ''), 'NA') AS state_name,
       md5(concat_ws('|', city, state_code, coalesce(zip, 'Unknown'))) AS location_key
FROM (
    SELECT DISTINCT state AS state_code, city, zip, lat AS latitude, lon AS longitude
    FROM listen_events
    WHERE city IS NOT NULL AND state IS NOT NULL
) AS place
LEFT JOIN (SELECT * FROM state_codes WHERE state_code <> '') AS state USING (state_code)
