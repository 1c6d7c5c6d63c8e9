-- The lowest code that each area reaches through areas of its cluster at most 1000 m apart.
-- uses: kmeans_assign, area_distances
WITH RECURSIVE links AS (
    SELECT d.postal_code AS src, d.other_code AS dst
    FROM area_distances d
    JOIN kmeans_assign a ON a.postal_code = d.postal_code
    JOIN kmeans_assign b ON b.postal_code = d.other_code
    WHERE a.cluster = b.cluster AND distance_m <= 1000
), reached AS (
    SELECT src AS postal_code, src AS origin FROM links GROUP BY src HAVING src = min(dst)
    UNION
    SELECT dst, origin FROM reached JOIN links ON src = postal_code
)
SELECT postal_code, cluster, min(origin) AS zone_code, count(*) OVER (PARTITION BY min(origin)) AS zone_size
FROM reached JOIN kmeans_assign USING (postal_code)
GROUP BY postal_code, cluster
