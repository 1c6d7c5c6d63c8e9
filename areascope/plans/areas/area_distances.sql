-- All pairs of areas at most 2000 m apart, each area with itself too.
-- uses: located_areas
SELECT a.postal_code, b.postal_code AS other_code,
       2 * 6371008.8 * asin(least(1, sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
FROM located_areas a JOIN located_areas b ON b.latitude BETWEEN a.latitude - 0.02 AND a.latitude + 0.02
WHERE distance_m <= 2000
