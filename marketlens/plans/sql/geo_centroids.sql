SELECT geolocation_state, geolocation_city, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng, count(*)::BIGINT AS samples
FROM geolocation WHERE geolocation_state IS NOT NULL AND geolocation_city IS NOT NULL GROUP BY 1, 2
