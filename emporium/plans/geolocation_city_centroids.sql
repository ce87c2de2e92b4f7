-- Mean position and point count per state and city key.
SELECT geolocation_state AS state, strip_accents(lower(trim(geolocation_city))) AS city,
       avg(geolocation_lat) AS latitude, avg(geolocation_lng) AS longitude, count(*) AS points
FROM geolocation
GROUP BY 1, 2
ORDER BY 1, 2
