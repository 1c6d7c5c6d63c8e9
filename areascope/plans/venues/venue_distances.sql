-- All pairs of an area and a venue at most 5000 m apart.
-- uses: located_areas, located_venues
SELECT postal_code, venue_id, category,
       2 * 6371008.8 * asin(least(1, sqrt(
           pow(sin(radians(v.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(v.latitude))
             * pow(sin(radians(v.longitude - a.longitude) / 2), 2)))) AS distance_m
FROM located_areas a JOIN located_venues v ON v.latitude BETWEEN a.latitude - 0.05 AND a.latitude + 0.05
WHERE distance_m <= 5000
