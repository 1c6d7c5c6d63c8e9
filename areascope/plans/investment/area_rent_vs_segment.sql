-- Each area's rent against the median of its cluster in its city.
-- uses: kmeans_assign, area_mean_rent
SELECT postal_code, city, cluster, rent, count(*) OVER peers AS peer_count, median(rent) OVER peers AS peer_median,
       rent / nullif(peer_median, 0) AS rent_ratio
FROM postal_areas JOIN kmeans_assign USING (postal_code) JOIN area_mean_rent USING (postal_code)
WHERE city IS NOT NULL
WINDOW peers AS (PARTITION BY city, cluster)
