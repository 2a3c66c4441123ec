-- Silver geolocation: one point per normalised ZIP prefix.
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state
FROM geolocation_clean
