-- The areas that no other area of their city beats on rent and venues.
-- uses: located_areas, area_mean_rent, radius_join
WITH candidates AS (
    SELECT postal_code, city, rent, count(venue_id) AS venue_count
    FROM located_areas JOIN area_mean_rent USING (postal_code) LEFT JOIN radius_join USING (postal_code)
    WHERE city IS NOT NULL
    GROUP BY ALL
)
SELECT a.*
FROM candidates a ANTI JOIN candidates b
  ON b.city = a.city AND b.rent <= a.rent + 1e-9 AND b.venue_count >= a.venue_count
 AND (b.rent < a.rent - 1e-9 OR b.venue_count > a.venue_count)
