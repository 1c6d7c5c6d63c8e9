-- Each venue's nearest area.
-- uses: located_areas, located_venues
WITH distances AS (
    SELECT venue_id, postal_code AS code,
           2 * 6371008.8 * asin(least(1, sqrt(
               pow(sin(radians(v.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(v.latitude))
                 * pow(sin(radians(v.longitude - a.longitude) / 2), 2)))) AS metres
    FROM located_venues v CROSS JOIN located_areas a
), nearest AS (
    SELECT venue_id, min({millimetres: round(metres * 1000), code: code, metres: metres}) AS best
    FROM distances GROUP BY venue_id
)
SELECT DISTINCT venue_id, best.code AS nearest_code, best.metres AS distance_m, best.code = postal_code AS agrees
FROM venues LEFT JOIN nearest USING (venue_id)
