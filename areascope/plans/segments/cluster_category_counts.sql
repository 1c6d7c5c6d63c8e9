-- Each cluster's number of venues in each category.
-- uses: kmeans_assign, nearby_venues
SELECT cluster, category, count(*) AS venue_count
FROM nearby_venues JOIN kmeans_assign USING (postal_code)
WHERE category IS NOT NULL
GROUP BY ALL
