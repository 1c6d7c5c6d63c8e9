-- Silhouette and inertia of each cluster, from all pairs of areas.
-- uses: kmeans_assign, mix_distances
WITH to_clusters AS (
    SELECT d.postal_code, o.cluster AS other, avg(mix_distance ** 2) AS mean, sum(mix_distance ** 2) AS total
    FROM mix_distances d JOIN kmeans_assign o ON o.postal_code = d.other_code
    GROUP BY ALL
), areas AS (
    SELECT cluster, min(mean) FILTER (other = cluster) AS a, min(mean) FILTER (other != cluster) AS b,
           min(total) FILTER (other = cluster) AS to_own
    FROM kmeans_assign LEFT JOIN to_clusters USING (postal_code)
    GROUP BY postal_code, cluster
)
SELECT cluster, count(*) AS area_count, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette,
       coalesce(sum(to_own), 0) / (2 * count(*)) AS inertia
FROM areas
GROUP BY cluster
