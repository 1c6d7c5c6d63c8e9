-- The middle of each city's area centres, the distance to the farthest, and the closest zoom that shows them all.
-- uses: located_areas
WITH sums AS (
    SELECT city, sum(cos(radians(latitude)) * cos(radians(longitude))) AS x,
           sum(cos(radians(latitude)) * sin(radians(longitude))) AS y, sum(sin(radians(latitude))) AS z
    FROM located_areas GROUP BY city
), middles AS (
    SELECT city, degrees(atan2(z, sqrt(x * x + y * y))) AS latitude, degrees(atan2(y, x)) AS longitude FROM sums
), extents AS (
    SELECT city, count(*) AS area_count, m.latitude, m.longitude,
           max(2 * 6371008.8 * asin(least(1, sqrt(
               pow(sin(radians(a.latitude - m.latitude) / 2), 2)
               + cos(radians(m.latitude)) * cos(radians(a.latitude))
                 * pow(sin(radians(a.longitude - m.longitude) / 2), 2))))) AS radius_m
    FROM middles m JOIN located_areas a USING (city)
    GROUP BY ALL
)
SELECT extents.*, coalesce(max(zoom), 0)::INT AS zoom
FROM extents LEFT JOIN range(16) AS zooms(zoom)
  ON 2 * radius_m <= 3 * 2 * pi() * 6371008.8 * cos(radians(latitude)) / 2 ** zoom
GROUP BY ALL
