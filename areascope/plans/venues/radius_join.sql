-- All pairs of an area and a venue at most 500 m apart.
-- uses: venue_distances
SELECT * FROM venue_distances WHERE distance_m <= 500
