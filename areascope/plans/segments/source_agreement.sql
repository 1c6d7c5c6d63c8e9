-- Areas by their nearest saved centre from stored searches and from the catalogue.
-- uses: kmeans_assign, per_area_limit
WITH shares AS (
    SELECT postal_code, category, count(*) / sum(count(*)) OVER (PARTITION BY postal_code) AS share
    FROM per_area_limit GROUP BY postal_code, category
), closest AS (
    -- The squared distance, less the area's own squared length, which is the same for every centre.
    SELECT postal_code, cluster_no,
           sum(CASE WHEN isfinite(weight) THEN weight * (weight - 2 * coalesce(share, 0)) ELSE 0 END) AS distance
    FROM (SELECT DISTINCT postal_code FROM shares) CROSS JOIN saved_centroids
    LEFT JOIN shares USING (postal_code, category)
    GROUP BY postal_code, cluster_no
    QUALIFY distance <= min(distance) OVER (PARTITION BY postal_code) + 1e-12
)
SELECT cluster AS search_cluster, catalogue_cluster, count(*) AS area_count,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster) AS fraction
FROM kmeans_assign
JOIN (SELECT postal_code, min(cluster_no) AS catalogue_cluster FROM closest GROUP BY postal_code) USING (postal_code)
GROUP BY cluster, catalogue_cluster
