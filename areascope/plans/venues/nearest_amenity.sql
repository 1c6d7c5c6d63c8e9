-- Each area's nearest venue of four categories within 5000 m.
-- uses: located_areas, venue_distances
SELECT postal_code, category, venue_id, distance_m
FROM located_areas CROSS JOIN (VALUES ('Supermarket'), ('Pharmacy'), ('Bus Stop'), ('Park')) AS amenities(category)
LEFT JOIN venue_distances USING (postal_code, category)
QUALIFY row_number() OVER (PARTITION BY postal_code, category ORDER BY round(distance_m * 1000), venue_id) = 1
