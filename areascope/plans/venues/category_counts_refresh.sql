-- Full counts per area and category, before and after the changes.
-- uses: located_areas, located_venues, venue_catalog_merge
WITH both_states AS (
    SELECT false AS is_after, category, latitude, longitude FROM located_venues
    UNION ALL
    SELECT true, category, venue_latitude, venue_longitude FROM venue_catalog_merge
    WHERE abs(venue_latitude) <= 90 AND abs(venue_longitude) <= 180
)
SELECT postal_code, category, count(*) FILTER (NOT is_after) AS count_before, count(*) FILTER (is_after) AS count_after
FROM located_areas a JOIN both_states v ON v.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
WHERE category IS NOT NULL
  AND 2 * 6371008.8 * asin(least(1, sqrt(
          pow(sin(radians(v.latitude - a.latitude) / 2), 2)
          + cos(radians(a.latitude)) * cos(radians(v.latitude))
            * pow(sin(radians(v.longitude - a.longitude) / 2), 2)))) <= 500
GROUP BY ALL
