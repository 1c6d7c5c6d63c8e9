-- Each cluster's number of named venues.
-- uses: kmeans_assign, nearby_venues
SELECT cluster, count(venue) AS venue_count FROM nearby_venues JOIN kmeans_assign USING (postal_code) GROUP BY cluster
