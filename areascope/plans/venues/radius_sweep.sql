-- Number and variety of venues around each area at four radii.
-- uses: located_areas, venue_distances
WITH counts AS (
    SELECT a.postal_code, radius_m, category, count(venue_id) AS venues
    FROM located_areas a CROSS JOIN (VALUES (250), (500), (1000), (2000)) AS radii(radius_m)
    LEFT JOIN venue_distances d ON d.postal_code = a.postal_code AND distance_m <= radius_m
    GROUP BY ALL
), shares AS (
    SELECT *, CASE WHEN category IS NOT NULL
                   THEN venues / sum(venues) OVER (PARTITION BY postal_code, radius_m, category IS NULL) END AS share
    FROM counts
)
SELECT postal_code, radius_m, sum(venues)::BIGINT AS venue_count, count(category) AS category_count,
       1 / sum(share * share) AS variety
FROM shares
GROUP BY ALL
