-- The venues within 500 m of each looked-up place.
-- uses: geocode_lookup, located_venues
WITH counts AS (
    SELECT entry_id, category, count(*) AS venues
    FROM (SELECT DISTINCT entry_id, latitude, longitude FROM geocode_lookup) a
    JOIN located_venues v ON v.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
    WHERE 2 * 6371008.8 * asin(least(1, sqrt(
              pow(sin(radians(v.latitude - a.latitude) / 2), 2)
              + cos(radians(a.latitude)) * cos(radians(v.latitude))
                * pow(sin(radians(v.longitude - a.longitude) / 2), 2)))) <= 500
    GROUP BY ALL
)
SELECT lookup_id, entry_id,
       CASE WHEN entry_id IS NOT NULL THEN coalesce(sum(venues), 0)::BIGINT END AS venue_count,
       CASE WHEN entry_id IS NOT NULL THEN count(category) END AS category_count,
       first(category ORDER BY venues DESC, category) FILTER (category IS NOT NULL) AS top_category
FROM geocode_lookup LEFT JOIN counts USING (entry_id)
GROUP BY lookup_id, entry_id
