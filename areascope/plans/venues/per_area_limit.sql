-- Each area's 100 nearest venues within 500 m.
-- uses: radius_join
SELECT postal_code,
       row_number() OVER (PARTITION BY postal_code ORDER BY round(distance_m * 1000), venue_id)::INT AS nearness,
       venue_id, category, distance_m
FROM radius_join
QUALIFY nearness <= 100
