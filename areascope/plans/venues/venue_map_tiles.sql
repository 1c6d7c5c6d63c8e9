-- Venues per Web Mercator tile at zooms 11 to 15.
-- uses: located_venues
WITH counts AS (
    SELECT zoom::INT AS zoom, least(floor((longitude + 180) / 360 * 2 ** zoom), 2 ** zoom - 1)::INT AS tile_x,
           floor((1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 * 2 ** zoom)::INT AS tile_y,
           category, count(*) AS venues
    FROM located_venues CROSS JOIN range(11, 16) AS zooms(zoom)
    WHERE abs(latitude) <= 85.05
    GROUP BY ALL
)
SELECT zoom, tile_x, tile_y, sum(venues)::BIGINT AS venue_count,
       first(category ORDER BY venues DESC, category) FILTER (category IS NOT NULL) AS top_category
FROM counts
GROUP BY ALL
