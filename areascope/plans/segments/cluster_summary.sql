-- Size, rent, venues and typical categories of each cluster.
-- uses: kmeans_assign, cluster_mean_rent, cluster_venue_counts, cluster_category_counts
SELECT cluster, area_count, mean_rent, venue_count, array_to_string(names[:3], ', ') AS typical_categories,
       area_count < 2 AS outlier
FROM (SELECT cluster, count(*) AS area_count FROM kmeans_assign GROUP BY cluster)
JOIN cluster_venue_counts USING (cluster)
LEFT JOIN cluster_mean_rent USING (cluster)
LEFT JOIN (SELECT cluster, list(category ORDER BY venue_count DESC, category) AS names
           FROM cluster_category_counts GROUP BY cluster) USING (cluster)
